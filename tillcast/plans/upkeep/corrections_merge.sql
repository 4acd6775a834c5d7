-- The rows of the three tables after all changes.
-- uses: standing_rows
SELECT table_name, store_id, row_id, version, business_date, stamped_at, amount, cancelled FROM standing_rows
