-- uses: recent_landed_rows AS period_rows, report_figures
SELECT * FROM report_figures
