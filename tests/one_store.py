"""Synthetic data for one store with hand-calculated expected metrics. The `note` column explains each row's purpose."""

from datetime import datetime

TABLES = {
    "holidays": """
        day_text
        28-02-17
    """,
    "sale_modes": """
        sale_mode_id,name
        1,counter
        2,delivery
        3,table
        4,tab
    """,
    "pos_operations": """
        source,operation_id,business_date,op_type,cancelled,note
        archive,1,2017-03-08,sale,false,split bill
        live,2,2017-03-08,sale,false,
        live,3,2017-03-08,sale,true,cancelled
        live,4,2017-03-08,refund,false,not a sale
        live,5,2017-03-08,sale,false,not closed
        live,6,2017-03-08,sale,false,its only payment is cancelled
        archive,7,2017-03-07,sale,false,previous day
        live,8,2017-03-08,sale,false,a payment without an amount still counts the party
    """,
    "pos_sales": """
        source,operation_id,sale_mode_id,party_size,closed,closed_at
        archive,1,3,2,true,2017-03-08 12:05:00
        live,2,3,1,true,2017-03-08 12:10:00
        live,3,3,4,true,2017-03-08 12:11:00
        live,4,3,1,true,2017-03-08 12:12:00
        live,5,3,2,false,
        live,6,3,3,true,2017-03-08 12:15:00
        archive,7,1,5,true,2017-03-07 12:20:00
        live,8,3,1,true,2017-03-08 12:20:00
    """,
    "pos_payments": """
        source,operation_id,amount,cancelled
        archive,1,20.00,false
        archive,1,15.00,
        live,2,18.03,false
        live,2,99.00,true
        live,3,40.00,false
        live,4,10.00,false
        live,5,12.00,false
        live,6,30.00,true
        archive,7,58.50,false
        live,8,,false
    """,
    "pos_tabs": """
        tab_id,status,opened_at,closed_at,note
        1,open,2017-03-08 12:15:00,,
        2,open,2017-03-08 12:25:00,,
        3,open,2017-03-08 12:30:00,,opened at the very instant: open
        4,closed,2017-03-08 11:40:00,2017-03-08 12:05:00,
        5,closed,2017-03-08 12:00:00,2017-03-08 12:30:00,closed at the very instant: not open
    """,
    "pos_items": """
        row_id,business_date,sold_at,group_id,quantity,line_total,cancelled,transferred,note
        1,2017-02-28,2017-02-28 12:05:00,12,0.600,40.00,false,false,previous month
        2,2017-03-07,2017-03-07 11:55:00,12,1.000,60.50,false,false,
        3,2017-03-07,2017-03-07 13:15:00,12,0.700,42.00,false,false,after the cutoff
        4,2017-03-08,2017-03-08 11:45:00,12,0.450,27.00,false,false,
        5,2017-03-08,2017-03-08 12:02:00,12,0.800,48.00,false,false,
        6,2017-03-08,2017-03-08 12:03:00,9,1.900,7.00,false,false,1.9 + 1.9 drinks are 3
        7,2017-03-08,2017-03-08 12:04:00,9,1.900,7.00,false,false,
        8,2017-03-08,2017-03-08 12:05:00,4,1.000,8.00,false,false,
        9,2017-03-08,2017-03-08 12:06:00,11,2.000,6.00,true,false,cancelled
        10,2017-03-08,2017-03-08 12:07:00,12,0.500,30.00,false,true,transferred
        11,2017-03-08,2017-03-08 12:08:00,7,1.000,3.00,false,false,revenue but no category
    """,
    "pos_discounts": """
        row_id,business_date,received_at,name,amount,cancelled,note
        1,2017-02-28,2017-02-28 12:10:00,ACME TV,4.00,false,
        2,2017-03-04,2017-03-04 12:10:00,ACME TV,7.00,false,Saturday
        3,2017-03-06,2017-03-06 12:15:00,ACME TV,5.00,false,
        4,2017-03-06,2017-03-06 14:00:00,STAFF,3.00,false,lowers the revenue baseline though after the cutoff
        5,2017-03-07,2017-03-07 12:00:00,ACME GUEST,2.00,false,
        6,2017-03-07,2017-03-07 12:10:00,ACME TV,9.00,true,cancelled
        7,2017-03-08,2017-03-08 12:05:00,ACME TV,4.00,false,
        8,2017-03-08,2017-03-08 12:06:00,ACME GUEST,2.50,false,a partner customer and an other discount
        9,2017-03-08,2017-03-08 12:07:00,STAFF,1.50,false,
        10,2017-03-08,2017-03-08 12:08:00,,1.00,false,in the total alone
        11,2017-03-08,2017-03-08 12:09:00,ACME TV,0.00,false,not positive
        12,2017-03-08,2017-03-08 12:10:00,acme tv,1.00,false,case doesn't matter
    """,
    "pos_headers": """
        row_id,opened_at,subtotal,cancelled,note
        1,2017-01-02 12:00:00,99.00,false,the base date isn't history
        2,2017-01-02 13:00:00,99.00,false,
        3,2017-02-28 12:00:00,40.00,false,a past holiday is history for working days
        4,2017-03-04 12:00:00,70.00,false,Saturday
        5,2017-03-04 13:00:00,80.00,false,
        6,2017-03-05 12:00:00,25.00,false,a Sunday is history for working days; it has no discount
        7,2017-03-06 11:40:00,30.00,false,
        8,2017-03-06 12:10:00,20.00,false,
        9,2017-03-06 12:20:00,50.00,true,counted but earns nothing
        10,2017-03-06 12:30:00,10.00,false,at the cutoff: neither before nor after
        11,2017-03-06 13:00:00,35.00,false,
        12,2017-03-06 13:30:00,12.00,false,
        13,2017-03-07 11:50:00,45.00,false,
        14,2017-03-07 12:05:00,15.50,false,
        15,2017-03-07 13:10:00,20.00,false,
        16,2017-03-07 13:20:00,22.00,false,
        17,2017-03-07 14:00:00,18.00,false,
        18,2017-03-07 17:15:00,14.00,false,between the shifts
        19,2017-03-07 18:30:00,60.00,false,dinner
        20,2017-03-08 12:00:00,33.00,false,today joins its own baseline
    """,
}

# As-of timestamps: a regular Wednesday, a Saturday with open tabs but no paid sales, and a past day that must exclude later rows.
INSTANTS = (
    datetime(2017, 3, 8, 12, 30),
    datetime(2017, 3, 11, 12, 30),
    datetime(2017, 3, 7, 12, 30),
)
EXPECTED = {
    "tickets": (7, 0, 5),
    "projected_tickets": (10, 0, 7),
    "diff_vs_avg": (6, 0, 4),
    "diff_vs_max": (4, 0, 2),
    "before_avg": (1, 1, 1),
    "before_min": (1, 1, 1),
    "before_max": (3, 1, 3),
    "after_avg": (3, 1, 2),
    "after_min": (2, 1, 2),
    "after_max": (5, 1, 2),
    "net_revenue": (90, 0, 58.5),
    "revenue_avg": (39.875, 63, 45.5),
    "revenue_min": (23, 63, 36),
    "revenue_max": (58.5, 63, 58.5),
    "avg_ticket": (12.8571, 0, 11.7),
    "discount_total": (10, 0, 2),
    "partner_amount": (5, 0, 0),
    "partner_count": (2, 0, 0),
    "partner_customers": (3, 0, 1),
    "partner_avg": (1, 1, 1),
    "other_amount": (4, 0, 2),
    "other_count": (2, 0, 1),
    "drinks": (3, 0, 0),
    "food_kg": (1.25, 0, 1),
    "desserts": (1, 0, 0),
    "candy": (0, 0, 0),
    "open_tabs": (3, 3, 0),
    "projected_revenue": (128.571, 0, 81.9),
    "food_per_person": (0.179, 0, 0.2),
    "food_kg_avg": (0.95, 0, 0.8),
    "food_per_person_avg": (0.713, 0, 0.533),
    "month_total": (175.5, 175.5, 43.5),
}
