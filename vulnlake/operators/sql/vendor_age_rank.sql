SELECT line_no, cve_id, vendor, days_since_added, rank_by_vendor FROM silver
