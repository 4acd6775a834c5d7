-- Each store's latest report.
-- uses: report_render
SELECT store_id, arg_max(report, as_of) AS report FROM report_render GROUP BY ALL
