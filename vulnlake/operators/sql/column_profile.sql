SELECT 'line_no' AS column_name, 'bigint' AS data_type, CAST(count(line_no) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS row_count FROM std
UNION ALL
SELECT 'release_id' AS column_name, 'bigint' AS data_type, CAST(count(release_id) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS row_count FROM std
UNION ALL
SELECT 'cve_id' AS column_name, 'string' AS data_type, CAST(count(cve_id) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS row_count FROM std
UNION ALL
SELECT 'vendor' AS column_name, 'string' AS data_type, CAST(count(vendor) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS row_count FROM std
UNION ALL
SELECT 'product' AS column_name, 'string' AS data_type, CAST(count(product) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS row_count FROM std
UNION ALL
SELECT 'vuln_name' AS column_name, 'string' AS data_type, CAST(count(vuln_name) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS row_count FROM std
UNION ALL
SELECT 'date_added' AS column_name, 'string' AS data_type, CAST(count(date_added) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS row_count FROM std
UNION ALL
SELECT 'description' AS column_name, 'string' AS data_type, CAST(count(description) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS row_count FROM std
UNION ALL
SELECT 'required_action' AS column_name, 'string' AS data_type, CAST(count(required_action) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS row_count FROM std
UNION ALL
SELECT 'due_date' AS column_name, 'string' AS data_type, CAST(count(due_date) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS row_count FROM std
UNION ALL
SELECT 'ransomware_known' AS column_name, 'string' AS data_type, CAST(count(ransomware_known) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS row_count FROM std
UNION ALL
SELECT 'notes' AS column_name, 'string' AS data_type, CAST(count(notes) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS row_count FROM std
UNION ALL
SELECT 'cwe_list' AS column_name, 'string' AS data_type, CAST(count(cwe_list) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS row_count FROM std
