-- uses: param_rows
SELECT * EXCLUDE (event_number) FROM param_rows
