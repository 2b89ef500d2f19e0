-- uses: report_figures
SELECT * FROM report_figures
