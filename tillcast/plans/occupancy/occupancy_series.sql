-- The open tabs at every reporting instant.
-- uses: tab_day_instants AS instants, open_tabs
SELECT * FROM open_tabs
