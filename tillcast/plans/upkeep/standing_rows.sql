-- The winning version of each row, unless it is a deletion.
-- uses: row_versions
SELECT *
FROM row_versions
QUALIFY NOT deleted
    AND row_number() OVER (PARTITION BY table_name, store_id, row_id
                           ORDER BY change_id IS NULL, version DESC, change_id DESC) = 1
