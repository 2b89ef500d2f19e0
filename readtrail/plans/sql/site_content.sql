-- The content report of the last landed days, by the site's taxonomy.
-- uses: recent_landed_rows AS period_rows, content_by_taxonomy
SELECT * FROM content_by_taxonomy
