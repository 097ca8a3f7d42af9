SELECT risk_level, CAST(count(cve_id) AS BIGINT) AS cve_id_count,
  round_even(avg(cvss_score) * 100, 0) / 100 AS cvss_score_mean,
  round_even(max(cvss_score) * 100, 0) / 100 AS cvss_score_max,
  CAST(count(DISTINCT vendor) AS BIGINT) AS vendor_nunique,
  CAST(count(*) FILTER (WHERE is_ransomware) AS BIGINT) AS is_ransomware_sum
FROM rows_ GROUP BY risk_level
