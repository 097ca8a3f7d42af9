WITH vals AS (
  SELECT 'days_to_due' AS metric, risk_level, line_no, cve_id, CAST(days_to_due AS DOUBLE) AS value FROM rows_ WHERE days_to_due IS NOT NULL
  UNION ALL
  SELECT 'cvss_score', CAST(NULL AS VARCHAR), line_no, cve_id, cvss_score FROM rows_ WHERE cvss_score IS NOT NULL),
f AS (
  SELECT metric, risk_level, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3 FROM vals GROUP BY metric, risk_level),
ff AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo_f, q3 + 1.5 * (q3 - q1) AS hi_f FROM f)
SELECT v.metric, v.risk_level, v.line_no, v.cve_id, v.value
FROM vals v JOIN ff ON v.metric = ff.metric AND v.risk_level IS NOT DISTINCT FROM ff.risk_level
WHERE v.value < ff.lo_f OR v.value > ff.hi_f
