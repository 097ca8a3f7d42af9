WITH c AS (SELECT vendor, year_added, CAST(count(*) AS BIGINT) AS rows FROM feat WHERE vendor IS NOT NULL GROUP BY vendor, year_added)
SELECT c.vendor, c.year_added, c.rows, CAST(coalesce(p.rows, 0) AS BIGINT) AS previous_rows,
  CAST(c.rows - coalesce(p.rows, 0) AS BIGINT) AS change
FROM c LEFT JOIN c p ON p.vendor = c.vendor AND p.year_added = c.year_added - 1
