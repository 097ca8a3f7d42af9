SELECT CAST(count(*) AS BIGINT) AS total_rows,
  CAST(count(DISTINCT vendor) AS BIGINT) AS distinct_vendors,
  CAST(count(*) FILTER (WHERE is_critical) AS BIGINT) AS critical_count,
  round_even(CAST(count(*) FILTER (WHERE is_critical) AS DOUBLE) / count(*) * 100 * 10, 0) / 10 AS critical_percent,
  CAST(count(*) FILTER (WHERE is_ransomware) AS BIGINT) AS ransomware_count,
  round_even(CAST(count(*) FILTER (WHERE is_ransomware) AS DOUBLE) / count(*) * 100 * 10, 0) / 10 AS ransomware_percent,
  round_even(avg(cvss_score) * 10, 0) / 10 AS mean_score
FROM rows_
