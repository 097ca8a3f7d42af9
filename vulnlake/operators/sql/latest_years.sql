SELECT line_no, cve_id, year_added FROM feat
WHERE year_added IN (SELECT DISTINCT year_added FROM feat ORDER BY year_added DESC LIMIT 3)
