-- The snapshot at every reporting instant.
-- uses: refresh_grid AS instants, snapshot
SELECT * FROM snapshot
