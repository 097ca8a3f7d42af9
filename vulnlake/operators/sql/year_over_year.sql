WITH y AS (SELECT year_added, count(*) AS n FROM feat GROUP BY year_added),
m AS (SELECT max(year_added) AS latest FROM y)
SELECT CAST(m.latest AS INTEGER) AS latest_year,
  CAST((SELECT n FROM y WHERE year_added = m.latest) AS BIGINT) AS latest_count,
  CAST(coalesce((SELECT n FROM y WHERE year_added = m.latest - 1), 0) AS BIGINT) AS previous_count,
  CAST((SELECT n FROM y WHERE year_added = m.latest) - coalesce((SELECT n FROM y WHERE year_added = m.latest - 1), 0) AS BIGINT) AS change
FROM m
