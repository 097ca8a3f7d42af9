SELECT line_no, cve_id, ransomware_known, days_since_added, risk_level FROM rows_
