SELECT vendor,
  CAST(count(cve_id) AS BIGINT) AS cve_id_count,
  round_even(avg(cvss_score) * 100, 0) / 100 AS cvss_score_mean,
  round_even(max(cvss_score) * 100, 0) / 100 AS cvss_score_max,
  round_even(stddev_samp(cvss_score) * 100, 0) / 100 AS cvss_score_std,
  CAST(count(*) FILTER (WHERE is_critical) AS BIGINT) AS is_critical_sum,
  CAST(count(*) FILTER (WHERE is_ransomware) AS BIGINT) AS is_ransomware_sum,
  round_even(avg(days_to_due) * 100, 0) / 100 AS days_to_due_mean,
  round_even(CAST(count(*) FILTER (WHERE is_critical) AS DOUBLE) / count(cve_id) * 100 * 10, 0) / 10 AS critical_percent
FROM rows_ WHERE vendor IS NOT NULL GROUP BY vendor
