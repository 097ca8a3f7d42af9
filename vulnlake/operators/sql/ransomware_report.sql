SELECT * FROM (SELECT
  CAST(count(*) FILTER (WHERE is_ransomware) AS BIGINT) AS ransomware_count,
  round_even(CAST(count(*) FILTER (WHERE is_ransomware) AS DOUBLE) / count(*) * 100 * 10, 0) / 10 AS percent_of_total,
  CAST(count(DISTINCT vendor) FILTER (WHERE is_ransomware) AS BIGINT) AS distinct_vendors,
  round_even(avg(cvss_score) FILTER (WHERE is_ransomware) * 10, 0) / 10 AS mean_score,
  CAST(max(cvss_score) FILTER (WHERE is_ransomware) AS DOUBLE) AS max_score,
  CAST(count(*) FILTER (WHERE is_ransomware AND is_critical) AS BIGINT) AS critical_count,
  round_even(avg(days_to_due) FILTER (WHERE is_ransomware), 0) AS mean_days_to_due
FROM rows_) WHERE ransomware_count > 0
