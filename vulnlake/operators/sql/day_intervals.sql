SELECT line_no, cve_id, days_to_due, days_since_added FROM feat
