SELECT 'Nortamo Software' AS vendor, CAST(count(*) AS BIGINT) AS rows,
  round_even(avg(cvss_score) * 10, 0) / 10 AS mean_score,
  CAST(count(*) FILTER (WHERE is_critical) AS BIGINT) AS critical_count,
  CAST(count(*) FILTER (WHERE is_ransomware) AS BIGINT) AS ransomware_count
FROM rows_ WHERE vendor = 'Nortamo Software'
