SELECT line_no, cve_id, is_critical, is_ransomware, is_recent FROM rows_
