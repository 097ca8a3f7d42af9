WITH t AS (
  SELECT r.year_added, r.risk_level, r.ransomware_known, r.vendor, regexp_replace(x.tok, '^\s+|\s+$', '', 'g') AS cwe
  FROM rows_ r, LATERAL (SELECT unnest(string_split(r.cwe_list, ',')) AS tok) x WHERE r.cwe_list IS NOT NULL)
SELECT view_id, cwe, count FROM (
  SELECT view_id, cwe, count, row_number() OVER (PARTITION BY view_id ORDER BY count DESC, cwe) AS rn FROM (
    SELECT v.view_id, r.cwe, CAST(count(*) AS BIGINT) AS count
    FROM facet_views v JOIN t r ON (v.years IS NULL OR len(v.years) = 0 OR list_contains(v.years, r.year_added))
  AND (v.risk_levels IS NULL OR len(v.risk_levels) = 0 OR list_contains(v.risk_levels, r.risk_level))
  AND (v.ransomware = 'all' OR r.ransomware_known = v.ransomware)
  AND (v.vendor_names IS NULL OR len(v.vendor_names) = 0 OR list_contains(v.vendor_names, r.vendor)) GROUP BY v.view_id, r.cwe)) WHERE rn <= 20
