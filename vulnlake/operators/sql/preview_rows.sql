SELECT line_no, release_id, cve_id, vendor, product, vuln_name, risk_level, cvss_score, ransomware_known, days_since_added
FROM rows_ ORDER BY release_id, line_no LIMIT 100
