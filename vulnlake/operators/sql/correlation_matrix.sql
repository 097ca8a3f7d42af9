SELECT 'cvss_score' AS metric, round(CASE WHEN var_samp(CAST(cvss_score AS DOUBLE)) > 0 THEN 1.0 END, 6) AS cvss_score, round(CASE WHEN regr_sxx(CAST(cvss_score AS DOUBLE), CAST(days_to_due AS DOUBLE)) * regr_syy(CAST(cvss_score AS DOUBLE), CAST(days_to_due AS DOUBLE)) > 0 THEN regr_sxy(CAST(cvss_score AS DOUBLE), CAST(days_to_due AS DOUBLE)) / sqrt(regr_sxx(CAST(cvss_score AS DOUBLE), CAST(days_to_due AS DOUBLE)) * regr_syy(CAST(cvss_score AS DOUBLE), CAST(days_to_due AS DOUBLE))) END, 6) AS days_to_due, round(CASE WHEN regr_sxx(CAST(cvss_score AS DOUBLE), CAST(days_since_added AS DOUBLE)) * regr_syy(CAST(cvss_score AS DOUBLE), CAST(days_since_added AS DOUBLE)) > 0 THEN regr_sxy(CAST(cvss_score AS DOUBLE), CAST(days_since_added AS DOUBLE)) / sqrt(regr_sxx(CAST(cvss_score AS DOUBLE), CAST(days_since_added AS DOUBLE)) * regr_syy(CAST(cvss_score AS DOUBLE), CAST(days_since_added AS DOUBLE))) END, 6) AS days_since_added, round(CASE WHEN regr_sxx(CAST(cvss_score AS DOUBLE), CAST(cwe_count AS DOUBLE)) * regr_syy(CAST(cvss_score AS DOUBLE), CAST(cwe_count AS DOUBLE)) > 0 THEN regr_sxy(CAST(cvss_score AS DOUBLE), CAST(cwe_count AS DOUBLE)) / sqrt(regr_sxx(CAST(cvss_score AS DOUBLE), CAST(cwe_count AS DOUBLE)) * regr_syy(CAST(cvss_score AS DOUBLE), CAST(cwe_count AS DOUBLE))) END, 6) AS cwe_count, round(CASE WHEN regr_sxx(CAST(cvss_score AS DOUBLE), CAST(is_critical AS DOUBLE)) * regr_syy(CAST(cvss_score AS DOUBLE), CAST(is_critical AS DOUBLE)) > 0 THEN regr_sxy(CAST(cvss_score AS DOUBLE), CAST(is_critical AS DOUBLE)) / sqrt(regr_sxx(CAST(cvss_score AS DOUBLE), CAST(is_critical AS DOUBLE)) * regr_syy(CAST(cvss_score AS DOUBLE), CAST(is_critical AS DOUBLE))) END, 6) AS is_critical, round(CASE WHEN regr_sxx(CAST(cvss_score AS DOUBLE), CAST(is_ransomware AS DOUBLE)) * regr_syy(CAST(cvss_score AS DOUBLE), CAST(is_ransomware AS DOUBLE)) > 0 THEN regr_sxy(CAST(cvss_score AS DOUBLE), CAST(is_ransomware AS DOUBLE)) / sqrt(regr_sxx(CAST(cvss_score AS DOUBLE), CAST(is_ransomware AS DOUBLE)) * regr_syy(CAST(cvss_score AS DOUBLE), CAST(is_ransomware AS DOUBLE))) END, 6) AS is_ransomware FROM rows_
UNION ALL
SELECT 'days_to_due' AS metric, round(CASE WHEN regr_sxx(CAST(days_to_due AS DOUBLE), CAST(cvss_score AS DOUBLE)) * regr_syy(CAST(days_to_due AS DOUBLE), CAST(cvss_score AS DOUBLE)) > 0 THEN regr_sxy(CAST(days_to_due AS DOUBLE), CAST(cvss_score AS DOUBLE)) / sqrt(regr_sxx(CAST(days_to_due AS DOUBLE), CAST(cvss_score AS DOUBLE)) * regr_syy(CAST(days_to_due AS DOUBLE), CAST(cvss_score AS DOUBLE))) END, 6) AS cvss_score, round(CASE WHEN var_samp(CAST(days_to_due AS DOUBLE)) > 0 THEN 1.0 END, 6) AS days_to_due, round(CASE WHEN regr_sxx(CAST(days_to_due AS DOUBLE), CAST(days_since_added AS DOUBLE)) * regr_syy(CAST(days_to_due AS DOUBLE), CAST(days_since_added AS DOUBLE)) > 0 THEN regr_sxy(CAST(days_to_due AS DOUBLE), CAST(days_since_added AS DOUBLE)) / sqrt(regr_sxx(CAST(days_to_due AS DOUBLE), CAST(days_since_added AS DOUBLE)) * regr_syy(CAST(days_to_due AS DOUBLE), CAST(days_since_added AS DOUBLE))) END, 6) AS days_since_added, round(CASE WHEN regr_sxx(CAST(days_to_due AS DOUBLE), CAST(cwe_count AS DOUBLE)) * regr_syy(CAST(days_to_due AS DOUBLE), CAST(cwe_count AS DOUBLE)) > 0 THEN regr_sxy(CAST(days_to_due AS DOUBLE), CAST(cwe_count AS DOUBLE)) / sqrt(regr_sxx(CAST(days_to_due AS DOUBLE), CAST(cwe_count AS DOUBLE)) * regr_syy(CAST(days_to_due AS DOUBLE), CAST(cwe_count AS DOUBLE))) END, 6) AS cwe_count, round(CASE WHEN regr_sxx(CAST(days_to_due AS DOUBLE), CAST(is_critical AS DOUBLE)) * regr_syy(CAST(days_to_due AS DOUBLE), CAST(is_critical AS DOUBLE)) > 0 THEN regr_sxy(CAST(days_to_due AS DOUBLE), CAST(is_critical AS DOUBLE)) / sqrt(regr_sxx(CAST(days_to_due AS DOUBLE), CAST(is_critical AS DOUBLE)) * regr_syy(CAST(days_to_due AS DOUBLE), CAST(is_critical AS DOUBLE))) END, 6) AS is_critical, round(CASE WHEN regr_sxx(CAST(days_to_due AS DOUBLE), CAST(is_ransomware AS DOUBLE)) * regr_syy(CAST(days_to_due AS DOUBLE), CAST(is_ransomware AS DOUBLE)) > 0 THEN regr_sxy(CAST(days_to_due AS DOUBLE), CAST(is_ransomware AS DOUBLE)) / sqrt(regr_sxx(CAST(days_to_due AS DOUBLE), CAST(is_ransomware AS DOUBLE)) * regr_syy(CAST(days_to_due AS DOUBLE), CAST(is_ransomware AS DOUBLE))) END, 6) AS is_ransomware FROM rows_
UNION ALL
SELECT 'days_since_added' AS metric, round(CASE WHEN regr_sxx(CAST(days_since_added AS DOUBLE), CAST(cvss_score AS DOUBLE)) * regr_syy(CAST(days_since_added AS DOUBLE), CAST(cvss_score AS DOUBLE)) > 0 THEN regr_sxy(CAST(days_since_added AS DOUBLE), CAST(cvss_score AS DOUBLE)) / sqrt(regr_sxx(CAST(days_since_added AS DOUBLE), CAST(cvss_score AS DOUBLE)) * regr_syy(CAST(days_since_added AS DOUBLE), CAST(cvss_score AS DOUBLE))) END, 6) AS cvss_score, round(CASE WHEN regr_sxx(CAST(days_since_added AS DOUBLE), CAST(days_to_due AS DOUBLE)) * regr_syy(CAST(days_since_added AS DOUBLE), CAST(days_to_due AS DOUBLE)) > 0 THEN regr_sxy(CAST(days_since_added AS DOUBLE), CAST(days_to_due AS DOUBLE)) / sqrt(regr_sxx(CAST(days_since_added AS DOUBLE), CAST(days_to_due AS DOUBLE)) * regr_syy(CAST(days_since_added AS DOUBLE), CAST(days_to_due AS DOUBLE))) END, 6) AS days_to_due, round(CASE WHEN var_samp(CAST(days_since_added AS DOUBLE)) > 0 THEN 1.0 END, 6) AS days_since_added, round(CASE WHEN regr_sxx(CAST(days_since_added AS DOUBLE), CAST(cwe_count AS DOUBLE)) * regr_syy(CAST(days_since_added AS DOUBLE), CAST(cwe_count AS DOUBLE)) > 0 THEN regr_sxy(CAST(days_since_added AS DOUBLE), CAST(cwe_count AS DOUBLE)) / sqrt(regr_sxx(CAST(days_since_added AS DOUBLE), CAST(cwe_count AS DOUBLE)) * regr_syy(CAST(days_since_added AS DOUBLE), CAST(cwe_count AS DOUBLE))) END, 6) AS cwe_count, round(CASE WHEN regr_sxx(CAST(days_since_added AS DOUBLE), CAST(is_critical AS DOUBLE)) * regr_syy(CAST(days_since_added AS DOUBLE), CAST(is_critical AS DOUBLE)) > 0 THEN regr_sxy(CAST(days_since_added AS DOUBLE), CAST(is_critical AS DOUBLE)) / sqrt(regr_sxx(CAST(days_since_added AS DOUBLE), CAST(is_critical AS DOUBLE)) * regr_syy(CAST(days_since_added AS DOUBLE), CAST(is_critical AS DOUBLE))) END, 6) AS is_critical, round(CASE WHEN regr_sxx(CAST(days_since_added AS DOUBLE), CAST(is_ransomware AS DOUBLE)) * regr_syy(CAST(days_since_added AS DOUBLE), CAST(is_ransomware AS DOUBLE)) > 0 THEN regr_sxy(CAST(days_since_added AS DOUBLE), CAST(is_ransomware AS DOUBLE)) / sqrt(regr_sxx(CAST(days_since_added AS DOUBLE), CAST(is_ransomware AS DOUBLE)) * regr_syy(CAST(days_since_added AS DOUBLE), CAST(is_ransomware AS DOUBLE))) END, 6) AS is_ransomware FROM rows_
UNION ALL
SELECT 'cwe_count' AS metric, round(CASE WHEN regr_sxx(CAST(cwe_count AS DOUBLE), CAST(cvss_score AS DOUBLE)) * regr_syy(CAST(cwe_count AS DOUBLE), CAST(cvss_score AS DOUBLE)) > 0 THEN regr_sxy(CAST(cwe_count AS DOUBLE), CAST(cvss_score AS DOUBLE)) / sqrt(regr_sxx(CAST(cwe_count AS DOUBLE), CAST(cvss_score AS DOUBLE)) * regr_syy(CAST(cwe_count AS DOUBLE), CAST(cvss_score AS DOUBLE))) END, 6) AS cvss_score, round(CASE WHEN regr_sxx(CAST(cwe_count AS DOUBLE), CAST(days_to_due AS DOUBLE)) * regr_syy(CAST(cwe_count AS DOUBLE), CAST(days_to_due AS DOUBLE)) > 0 THEN regr_sxy(CAST(cwe_count AS DOUBLE), CAST(days_to_due AS DOUBLE)) / sqrt(regr_sxx(CAST(cwe_count AS DOUBLE), CAST(days_to_due AS DOUBLE)) * regr_syy(CAST(cwe_count AS DOUBLE), CAST(days_to_due AS DOUBLE))) END, 6) AS days_to_due, round(CASE WHEN regr_sxx(CAST(cwe_count AS DOUBLE), CAST(days_since_added AS DOUBLE)) * regr_syy(CAST(cwe_count AS DOUBLE), CAST(days_since_added AS DOUBLE)) > 0 THEN regr_sxy(CAST(cwe_count AS DOUBLE), CAST(days_since_added AS DOUBLE)) / sqrt(regr_sxx(CAST(cwe_count AS DOUBLE), CAST(days_since_added AS DOUBLE)) * regr_syy(CAST(cwe_count AS DOUBLE), CAST(days_since_added AS DOUBLE))) END, 6) AS days_since_added, round(CASE WHEN var_samp(CAST(cwe_count AS DOUBLE)) > 0 THEN 1.0 END, 6) AS cwe_count, round(CASE WHEN regr_sxx(CAST(cwe_count AS DOUBLE), CAST(is_critical AS DOUBLE)) * regr_syy(CAST(cwe_count AS DOUBLE), CAST(is_critical AS DOUBLE)) > 0 THEN regr_sxy(CAST(cwe_count AS DOUBLE), CAST(is_critical AS DOUBLE)) / sqrt(regr_sxx(CAST(cwe_count AS DOUBLE), CAST(is_critical AS DOUBLE)) * regr_syy(CAST(cwe_count AS DOUBLE), CAST(is_critical AS DOUBLE))) END, 6) AS is_critical, round(CASE WHEN regr_sxx(CAST(cwe_count AS DOUBLE), CAST(is_ransomware AS DOUBLE)) * regr_syy(CAST(cwe_count AS DOUBLE), CAST(is_ransomware AS DOUBLE)) > 0 THEN regr_sxy(CAST(cwe_count AS DOUBLE), CAST(is_ransomware AS DOUBLE)) / sqrt(regr_sxx(CAST(cwe_count AS DOUBLE), CAST(is_ransomware AS DOUBLE)) * regr_syy(CAST(cwe_count AS DOUBLE), CAST(is_ransomware AS DOUBLE))) END, 6) AS is_ransomware FROM rows_
UNION ALL
SELECT 'is_critical' AS metric, round(CASE WHEN regr_sxx(CAST(is_critical AS DOUBLE), CAST(cvss_score AS DOUBLE)) * regr_syy(CAST(is_critical AS DOUBLE), CAST(cvss_score AS DOUBLE)) > 0 THEN regr_sxy(CAST(is_critical AS DOUBLE), CAST(cvss_score AS DOUBLE)) / sqrt(regr_sxx(CAST(is_critical AS DOUBLE), CAST(cvss_score AS DOUBLE)) * regr_syy(CAST(is_critical AS DOUBLE), CAST(cvss_score AS DOUBLE))) END, 6) AS cvss_score, round(CASE WHEN regr_sxx(CAST(is_critical AS DOUBLE), CAST(days_to_due AS DOUBLE)) * regr_syy(CAST(is_critical AS DOUBLE), CAST(days_to_due AS DOUBLE)) > 0 THEN regr_sxy(CAST(is_critical AS DOUBLE), CAST(days_to_due AS DOUBLE)) / sqrt(regr_sxx(CAST(is_critical AS DOUBLE), CAST(days_to_due AS DOUBLE)) * regr_syy(CAST(is_critical AS DOUBLE), CAST(days_to_due AS DOUBLE))) END, 6) AS days_to_due, round(CASE WHEN regr_sxx(CAST(is_critical AS DOUBLE), CAST(days_since_added AS DOUBLE)) * regr_syy(CAST(is_critical AS DOUBLE), CAST(days_since_added AS DOUBLE)) > 0 THEN regr_sxy(CAST(is_critical AS DOUBLE), CAST(days_since_added AS DOUBLE)) / sqrt(regr_sxx(CAST(is_critical AS DOUBLE), CAST(days_since_added AS DOUBLE)) * regr_syy(CAST(is_critical AS DOUBLE), CAST(days_since_added AS DOUBLE))) END, 6) AS days_since_added, round(CASE WHEN regr_sxx(CAST(is_critical AS DOUBLE), CAST(cwe_count AS DOUBLE)) * regr_syy(CAST(is_critical AS DOUBLE), CAST(cwe_count AS DOUBLE)) > 0 THEN regr_sxy(CAST(is_critical AS DOUBLE), CAST(cwe_count AS DOUBLE)) / sqrt(regr_sxx(CAST(is_critical AS DOUBLE), CAST(cwe_count AS DOUBLE)) * regr_syy(CAST(is_critical AS DOUBLE), CAST(cwe_count AS DOUBLE))) END, 6) AS cwe_count, round(CASE WHEN var_samp(CAST(is_critical AS DOUBLE)) > 0 THEN 1.0 END, 6) AS is_critical, round(CASE WHEN regr_sxx(CAST(is_critical AS DOUBLE), CAST(is_ransomware AS DOUBLE)) * regr_syy(CAST(is_critical AS DOUBLE), CAST(is_ransomware AS DOUBLE)) > 0 THEN regr_sxy(CAST(is_critical AS DOUBLE), CAST(is_ransomware AS DOUBLE)) / sqrt(regr_sxx(CAST(is_critical AS DOUBLE), CAST(is_ransomware AS DOUBLE)) * regr_syy(CAST(is_critical AS DOUBLE), CAST(is_ransomware AS DOUBLE))) END, 6) AS is_ransomware FROM rows_
UNION ALL
SELECT 'is_ransomware' AS metric, round(CASE WHEN regr_sxx(CAST(is_ransomware AS DOUBLE), CAST(cvss_score AS DOUBLE)) * regr_syy(CAST(is_ransomware AS DOUBLE), CAST(cvss_score AS DOUBLE)) > 0 THEN regr_sxy(CAST(is_ransomware AS DOUBLE), CAST(cvss_score AS DOUBLE)) / sqrt(regr_sxx(CAST(is_ransomware AS DOUBLE), CAST(cvss_score AS DOUBLE)) * regr_syy(CAST(is_ransomware AS DOUBLE), CAST(cvss_score AS DOUBLE))) END, 6) AS cvss_score, round(CASE WHEN regr_sxx(CAST(is_ransomware AS DOUBLE), CAST(days_to_due AS DOUBLE)) * regr_syy(CAST(is_ransomware AS DOUBLE), CAST(days_to_due AS DOUBLE)) > 0 THEN regr_sxy(CAST(is_ransomware AS DOUBLE), CAST(days_to_due AS DOUBLE)) / sqrt(regr_sxx(CAST(is_ransomware AS DOUBLE), CAST(days_to_due AS DOUBLE)) * regr_syy(CAST(is_ransomware AS DOUBLE), CAST(days_to_due AS DOUBLE))) END, 6) AS days_to_due, round(CASE WHEN regr_sxx(CAST(is_ransomware AS DOUBLE), CAST(days_since_added AS DOUBLE)) * regr_syy(CAST(is_ransomware AS DOUBLE), CAST(days_since_added AS DOUBLE)) > 0 THEN regr_sxy(CAST(is_ransomware AS DOUBLE), CAST(days_since_added AS DOUBLE)) / sqrt(regr_sxx(CAST(is_ransomware AS DOUBLE), CAST(days_since_added AS DOUBLE)) * regr_syy(CAST(is_ransomware AS DOUBLE), CAST(days_since_added AS DOUBLE))) END, 6) AS days_since_added, round(CASE WHEN regr_sxx(CAST(is_ransomware AS DOUBLE), CAST(cwe_count AS DOUBLE)) * regr_syy(CAST(is_ransomware AS DOUBLE), CAST(cwe_count AS DOUBLE)) > 0 THEN regr_sxy(CAST(is_ransomware AS DOUBLE), CAST(cwe_count AS DOUBLE)) / sqrt(regr_sxx(CAST(is_ransomware AS DOUBLE), CAST(cwe_count AS DOUBLE)) * regr_syy(CAST(is_ransomware AS DOUBLE), CAST(cwe_count AS DOUBLE))) END, 6) AS cwe_count, round(CASE WHEN regr_sxx(CAST(is_ransomware AS DOUBLE), CAST(is_critical AS DOUBLE)) * regr_syy(CAST(is_ransomware AS DOUBLE), CAST(is_critical AS DOUBLE)) > 0 THEN regr_sxy(CAST(is_ransomware AS DOUBLE), CAST(is_critical AS DOUBLE)) / sqrt(regr_sxx(CAST(is_ransomware AS DOUBLE), CAST(is_critical AS DOUBLE)) * regr_syy(CAST(is_ransomware AS DOUBLE), CAST(is_critical AS DOUBLE))) END, 6) AS is_critical, round(CASE WHEN var_samp(CAST(is_ransomware AS DOUBLE)) > 0 THEN 1.0 END, 6) AS is_ransomware FROM rows_
