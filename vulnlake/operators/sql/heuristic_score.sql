SELECT line_no, cve_id, cvss_score FROM rows_
