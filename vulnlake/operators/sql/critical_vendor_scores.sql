SELECT vendor, avg(cvss_score) AS avg_score, CAST(count(cve_id) AS BIGINT) AS vuln_count
FROM rows_ WHERE is_critical AND vendor IS NOT NULL GROUP BY vendor
