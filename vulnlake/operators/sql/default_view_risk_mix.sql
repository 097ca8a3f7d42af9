WITH v AS (SELECT * FROM rows_ WHERE year_added IN (SELECT DISTINCT year_added FROM rows_ ORDER BY year_added DESC LIMIT 3)),
t AS (SELECT count(*) AS view_rows, count(DISTINCT vendor) AS view_vendors FROM v)
SELECT risk_level, CAST(count(*) AS BIGINT) AS count,
  round_even(CAST(count(*) AS DOUBLE) / (SELECT view_rows FROM t) * 100 * 10, 0) / 10 AS percent,
  CAST((SELECT view_rows FROM t) AS BIGINT) AS view_rows, CAST((SELECT view_vendors FROM t) AS BIGINT) AS view_vendors
FROM v GROUP BY risk_level
