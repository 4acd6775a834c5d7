-- Once all requests have arrived, the stream's trends are those of the whole table.
-- uses: snapshot_trend
SELECT * FROM snapshot_trend
