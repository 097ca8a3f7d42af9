WITH tv AS (SELECT vendor, count(*) AS n FROM rows_ WHERE vendor IS NOT NULL GROUP BY vendor ORDER BY n DESC, vendor LIMIT 3),
mc AS (SELECT cwe FROM tokens GROUP BY cwe ORDER BY count(*) DESC, cwe LIMIT 1)
SELECT DATE '2026-07-01' AS report_date,
  CAST(count(*) AS BIGINT) AS total_vulnerabilities,
  CAST(count(DISTINCT vendor) AS BIGINT) AS distinct_vendors,
  CAST(count(DISTINCT product) AS BIGINT) AS distinct_products,
  CAST(count(*) FILTER (WHERE is_critical) AS BIGINT) AS critical_count,
  round_even(CAST(count(*) FILTER (WHERE is_critical) AS DOUBLE) / count(*) * 100 * 10, 0) / 10 AS critical_percent,
  CAST(count(*) FILTER (WHERE is_ransomware) AS BIGINT) AS ransomware_count,
  round_even(CAST(count(*) FILTER (WHERE is_ransomware) AS DOUBLE) / count(*) * 100 * 10, 0) / 10 AS ransomware_percent,
  round_even(avg(cvss_score) * 10, 0) / 10 AS mean_score,
  round_even(quantile_cont(cvss_score, 0.5) * 10, 0) / 10 AS median_score,
  CAST(max(cvss_score) AS DOUBLE) AS max_score,
  round_even(avg(days_to_due), 0) AS mean_days_to_due,
  CAST(max(days_since_added) AS INTEGER) AS oldest_age_days,
  (SELECT coalesce('{' || string_agg('"' || replace(replace(vendor, '\', '\\'), '"', '\"') || '":' || CAST(n AS VARCHAR), ',' ORDER BY n DESC, vendor) || '}', '{}') FROM tv) AS top_3_vendors,
  (SELECT cwe FROM mc) AS most_common_cwe,
  CAST(count(*) FILTER (WHERE year_added = 2026) AS BIGINT) AS current_year_count
FROM rows_
