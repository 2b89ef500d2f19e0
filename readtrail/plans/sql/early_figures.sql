-- uses: early_events AS web_events, report_figures
SELECT * FROM report_figures
