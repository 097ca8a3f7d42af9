SELECT view_id, vendor, count FROM (
  SELECT view_id, vendor, count, row_number() OVER (PARTITION BY view_id ORDER BY count DESC, vendor) AS rn FROM (
    SELECT v.view_id, r.vendor, CAST(count(*) AS BIGINT) AS count
    FROM facet_views v JOIN rows_ r ON (v.years IS NULL OR len(v.years) = 0 OR list_contains(v.years, r.year_added))
  AND (v.risk_levels IS NULL OR len(v.risk_levels) = 0 OR list_contains(v.risk_levels, r.risk_level))
  AND (v.ransomware = 'all' OR r.ransomware_known = v.ransomware)
  AND (v.vendor_names IS NULL OR len(v.vendor_names) = 0 OR list_contains(v.vendor_names, r.vendor)) WHERE r.vendor IS NOT NULL AND r.is_ransomware
    GROUP BY v.view_id, r.vendor)) WHERE rn <= 10
