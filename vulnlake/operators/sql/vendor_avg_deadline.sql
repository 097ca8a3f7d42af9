SELECT line_no, cve_id, vendor, days_to_due, avg_days_to_due_by_vendor FROM silver
