SELECT line_no, cve_id, cvss_score, cvss_severity FROM silver
