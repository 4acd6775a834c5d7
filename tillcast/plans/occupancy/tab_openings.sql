-- The instants at which tabs were opened, and how many.
SELECT store_id, opened_at AS as_of, count(*) AS opened FROM pos_tabs WHERE opened_at IS NOT NULL GROUP BY ALL
