SELECT line_no, cve_id, vendor, days_to_due FROM feat WHERE days_to_due > 0 AND days_to_due < 30
