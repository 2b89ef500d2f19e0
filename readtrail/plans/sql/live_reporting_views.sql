-- uses: early_figures AS early, publish_reports AS landed, corrected_figures AS corrected
SELECT 1::BIGINT AS moment, * FROM early
UNION ALL
SELECT 2, * FROM landed
UNION ALL
SELECT 3, * FROM corrected
