SELECT line_no, cve_id, date_added, due_date FROM dated
