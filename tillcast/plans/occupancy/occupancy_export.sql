-- The samples until closing as tab-separated lines.
-- uses: occupancy_until_close
SELECT store_id, ts::DATE AS day,
       concat_ws(chr(9), strftime(ts, '%d/%m/%Y'), strftime(ts, '%H:%M:%S'), open_tabs) AS line
FROM occupancy_until_close
