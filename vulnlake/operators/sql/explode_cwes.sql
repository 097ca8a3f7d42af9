SELECT line_no, cve_id, cwe FROM tokens
UNION ALL
SELECT line_no, cve_id, CAST(NULL AS VARCHAR) AS cwe FROM rows_ WHERE cwe_list IS NULL
