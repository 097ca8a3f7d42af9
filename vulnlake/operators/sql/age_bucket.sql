SELECT line_no, cve_id, days_since_added, time_category FROM rows_
