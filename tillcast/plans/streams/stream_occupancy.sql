-- Once all samples have arrived, the stream's log is that of the whole table.
-- uses: occupancy_upsert
SELECT * EXCLUDE (ts) FROM occupancy_upsert
