-- Shared definitions: bronze rows (missing markers nulled), standardized names, row features,
-- and silver (row features plus vendor features) at as-of date 2026-07-01.
bronze AS (
  SELECT line_no, release_id,
    CASE WHEN "cveID" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "cveID" END AS "cveID",
    CASE WHEN "vendorProject" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "vendorProject" END AS "vendorProject",
    CASE WHEN "product" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "product" END AS "product",
    CASE WHEN "vulnerabilityName" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "vulnerabilityName" END AS "vulnerabilityName",
    CASE WHEN "dateAdded" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "dateAdded" END AS "dateAdded",
    CASE WHEN "shortDescription" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "shortDescription" END AS "shortDescription",
    CASE WHEN "requiredAction" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "requiredAction" END AS "requiredAction",
    CASE WHEN "dueDate" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "dueDate" END AS "dueDate",
    CASE WHEN "knownRansomwareCampaignUse" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "knownRansomwareCampaignUse" END AS "knownRansomwareCampaignUse",
    CASE WHEN "notes" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "notes" END AS "notes",
    CASE WHEN "cwes" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE "cwes" END AS "cwes"
  FROM vuln_feed
),
std AS (
  SELECT line_no, release_id, "cveID" AS cve_id, "vendorProject" AS vendor, product,
    "vulnerabilityName" AS vuln_name, "dateAdded" AS date_added, "shortDescription" AS description,
    "requiredAction" AS required_action, "dueDate" AS due_date,
    "knownRansomwareCampaignUse" AS ransomware_known, notes, cwes AS cwe_list
  FROM bronze
),
dated AS (
  SELECT line_no, release_id, cve_id, vendor, product, vuln_name,
    CAST(strptime(date_added, '%Y-%m-%d') AS DATE) AS date_added,
    description, required_action,
    CASE WHEN regexp_full_match(due_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(due_date, '%Y-%m-%d') AS DATE) END AS due_date,
    ransomware_known, notes, cwe_list
  FROM std
),
feat AS (
  SELECT *,
    CAST(year(date_added) AS INTEGER) AS year_added,
    CAST(month(date_added) AS INTEGER) AS month_added,
    CAST(quarter(date_added) AS INTEGER) AS quarter_added,
    CAST(weekofyear(date_added) AS INTEGER) AS week_added,
    dayname(date_added) AS day_of_week,
    CAST(due_date - date_added AS INTEGER) AS days_to_due,
    CAST(DATE '2026-07-01' - date_added AS INTEGER) AS days_since_added,
    regexp_replace(split_part(cwe_list, ',', 1), '^\s+|\s+$', '', 'g') AS primary_cwe,
    CAST(CASE WHEN cwe_list IS NULL THEN 0 ELSE length(cwe_list) - length(replace(cwe_list, ',', '')) + 1 END AS INTEGER) AS cwe_count,
    coalesce(ransomware_known = 'Known', false) AS is_ransomware,
    lower(description) AS ldesc
  FROM dated
),
rows_ AS (
  SELECT *,
    CASE WHEN is_ransomware THEN 'CRITICAL' WHEN days_since_added < 30 THEN 'HIGH'
         WHEN days_since_added < 90 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
    CASE WHEN days_since_added > 0 AND days_since_added <= 30 THEN '< 1 mês'
         WHEN days_since_added > 30 AND days_since_added <= 90 THEN '1-3 meses'
         WHEN days_since_added > 90 AND days_since_added <= 180 THEN '3-6 meses'
         WHEN days_since_added > 180 AND days_since_added <= 365 THEN '6-12 meses'
         WHEN days_since_added > 365 THEN '> 1 ano' END AS time_category,
    is_ransomware AS is_critical,
    coalesce(days_since_added < 30, false) AS is_recent,
    CAST(coalesce(contains(ldesc, 'remote'), false) AS INTEGER) AS has_remote,
    CAST(coalesce(contains(ldesc, 'execute'), false) AS INTEGER) AS has_execute,
    CAST(coalesce(contains(ldesc, 'privilege'), false) AS INTEGER) AS has_privilege,
    CAST(coalesce(contains(ldesc, 'bypass'), false) AS INTEGER) AS has_bypass,
    CAST(coalesce(contains(ldesc, 'memory'), false) AS INTEGER) AS has_memory,
    CAST(least(greatest(5.0
      + CASE WHEN is_ransomware THEN 3.0 ELSE 0.0 END
      + CASE WHEN coalesce(contains(ldesc, 'remote code') OR contains(ldesc, 'execute'), false) THEN 1.5 ELSE 0.0 END
      + CASE WHEN coalesce(contains(ldesc, 'privilege') OR contains(ldesc, 'escalation'), false) THEN 1.0 ELSE 0.0 END
      + CASE WHEN coalesce(contains(ldesc, 'bypass'), false) THEN 0.5 ELSE 0.0 END, 0.0), 10.0) AS DOUBLE) AS cvss_score
  FROM feat
),
silver AS (
  SELECT line_no, release_id, cve_id, vendor, product, vuln_name, date_added, description,
    required_action, due_date, ransomware_known, notes, cwe_list, year_added, month_added,
    quarter_added, week_added, day_of_week, days_to_due, days_since_added, primary_cwe, cwe_count,
    CASE WHEN vendor IS NOT NULL THEN round_even(avg(days_to_due) OVER (PARTITION BY vendor), 0) END
      AS avg_days_to_due_by_vendor,
    CASE WHEN vendor IS NOT NULL THEN CAST(dense_rank() OVER (PARTITION BY vendor ORDER BY days_since_added DESC) AS INTEGER) END
      AS rank_by_vendor,
    risk_level, time_category, is_critical, is_ransomware, is_recent, has_remote, has_execute,
    has_privilege, has_bypass, has_memory, cvss_score,
    CASE WHEN cvss_score > 0 AND cvss_score <= 4 THEN 'LOW' WHEN cvss_score > 4 AND cvss_score <= 7 THEN 'MEDIUM'
         WHEN cvss_score > 7 AND cvss_score <= 9 THEN 'HIGH' WHEN cvss_score > 9 AND cvss_score <= 10 THEN 'CRITICAL' END
      AS cvss_severity
  FROM rows_
),
tokens AS (
  SELECT line_no, cve_id, is_critical, regexp_replace(t.tok, '^\s+|\s+$', '', 'g') AS cwe
  FROM rows_, LATERAL (SELECT unnest(string_split(cwe_list, ',')) AS tok) t
  WHERE cwe_list IS NOT NULL
)
