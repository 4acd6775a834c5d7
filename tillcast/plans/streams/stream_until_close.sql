-- Once all samples have arrived, those passed on are the whole table's until closing.
-- uses: occupancy_until_close
SELECT * FROM occupancy_until_close
