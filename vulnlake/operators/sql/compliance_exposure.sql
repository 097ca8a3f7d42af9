SELECT 'NIST CSF' AS framework, DATE '2026-07-01' AS report_date,
  CAST(count(*) FILTER (WHERE risk_level = 'CRITICAL') AS BIGINT) AS open_critical,
  CAST(count(*) FILTER (WHERE risk_level = 'HIGH') AS BIGINT) AS open_high,
  round_even(avg(days_to_due), 0) AS mean_days_to_due,
  CAST(count(*) FILTER (WHERE days_since_added > 365) AS DOUBLE) / count(*) * 100 AS percent_older_than_year
FROM rows_
