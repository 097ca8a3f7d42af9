WITH r AS (SELECT * FROM rows_ WHERE is_ransomware AND vendor IS NOT NULL),
firsts AS (
  SELECT vendor, string_agg(product, ', ' ORDER BY release_id, line_no) AS product
  FROM (SELECT vendor, product, release_id, line_no,
               row_number() OVER (PARTITION BY vendor ORDER BY release_id, line_no) AS rn
        FROM r WHERE product IS NOT NULL) WHERE rn <= 3 GROUP BY vendor)
SELECT s.vendor, s.cve_id, s.cvss_score, coalesce(f.product, '') AS product FROM (
  SELECT vendor, CAST(count(cve_id) AS BIGINT) AS cve_id, round_even(avg(cvss_score) * 10, 0) / 10 AS cvss_score
  FROM r GROUP BY vendor) s LEFT JOIN firsts f ON s.vendor = f.vendor
