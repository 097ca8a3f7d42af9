SELECT cve_id, vendor, product, vuln_name, cvss_score, days_since_added FROM rows_
WHERE is_critical ORDER BY cvss_score DESC, release_id, line_no LIMIT 15
