-- Once all rows have arrived, the stream's snapshots are those of the whole tables.
-- uses: last_refresh_instants AS instants, snapshot
SELECT * FROM snapshot
