SELECT v.view_id, CAST(count(r.line_no) AS BIGINT) AS rows, CAST(count(DISTINCT r.vendor) AS BIGINT) AS distinct_vendors,
  CAST(count(*) FILTER (WHERE r.is_critical) AS BIGINT) AS critical_count,
  CAST(count(*) FILTER (WHERE r.is_ransomware) AS BIGINT) AS ransomware_count
FROM facet_views v LEFT JOIN rows_ r ON (v.years IS NULL OR len(v.years) = 0 OR list_contains(v.years, r.year_added))
  AND (v.risk_levels IS NULL OR len(v.risk_levels) = 0 OR list_contains(v.risk_levels, r.risk_level))
  AND (v.ransomware = 'all' OR r.ransomware_known = v.ransomware)
  AND (v.vendor_names IS NULL OR len(v.vendor_names) = 0 OR list_contains(v.vendor_names, r.vendor)) GROUP BY v.view_id
