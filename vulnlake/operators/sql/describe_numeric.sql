SELECT 'cvss_score' AS metric, CAST(count(CAST(cvss_score AS DOUBLE)) AS BIGINT) AS count, avg(CAST(cvss_score AS DOUBLE)) AS mean, round(stddev_samp(CAST(cvss_score AS DOUBLE)), 6) AS std, min(CAST(cvss_score AS DOUBLE)) AS min, quantile_cont(CAST(cvss_score AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(cvss_score AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(cvss_score AS DOUBLE), 0.75) AS p75, max(CAST(cvss_score AS DOUBLE)) AS max FROM rows_
UNION ALL
SELECT 'days_to_due' AS metric, CAST(count(CAST(days_to_due AS DOUBLE)) AS BIGINT) AS count, avg(CAST(days_to_due AS DOUBLE)) AS mean, round(stddev_samp(CAST(days_to_due AS DOUBLE)), 6) AS std, min(CAST(days_to_due AS DOUBLE)) AS min, quantile_cont(CAST(days_to_due AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(days_to_due AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(days_to_due AS DOUBLE), 0.75) AS p75, max(CAST(days_to_due AS DOUBLE)) AS max FROM rows_
UNION ALL
SELECT 'days_since_added' AS metric, CAST(count(CAST(days_since_added AS DOUBLE)) AS BIGINT) AS count, avg(CAST(days_since_added AS DOUBLE)) AS mean, round(stddev_samp(CAST(days_since_added AS DOUBLE)), 6) AS std, min(CAST(days_since_added AS DOUBLE)) AS min, quantile_cont(CAST(days_since_added AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(days_since_added AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(days_since_added AS DOUBLE), 0.75) AS p75, max(CAST(days_since_added AS DOUBLE)) AS max FROM rows_
UNION ALL
SELECT 'cwe_count' AS metric, CAST(count(CAST(cwe_count AS DOUBLE)) AS BIGINT) AS count, avg(CAST(cwe_count AS DOUBLE)) AS mean, round(stddev_samp(CAST(cwe_count AS DOUBLE)), 6) AS std, min(CAST(cwe_count AS DOUBLE)) AS min, quantile_cont(CAST(cwe_count AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(cwe_count AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(cwe_count AS DOUBLE), 0.75) AS p75, max(CAST(cwe_count AS DOUBLE)) AS max FROM rows_
