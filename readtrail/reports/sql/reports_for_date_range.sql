-- uses: last_month_events AS web_events, report_figures
SELECT * FROM report_figures
