SELECT line_no, cve_id, date_added, year_added, month_added, quarter_added, week_added, day_of_week FROM feat
