-- uses: origin_totals
SELECT * FROM origin_totals
WHERE sessions >= 20
ORDER BY sessions DESC, source NULLS FIRST, medium NULLS FIRST
