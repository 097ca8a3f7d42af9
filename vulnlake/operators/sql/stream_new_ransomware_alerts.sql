WITH k AS (
  SELECT upper(regexp_replace("cveID", '^\s+|\s+$', '', 'g')) AS cve_id, release_id, line_no, "vendorProject" AS vendor,
    coalesce("knownRansomwareCampaignUse" = 'Known', false) AS known
  FROM bronze),
firsts AS (SELECT cve_id, arg_min(line_no, (release_id, line_no)) AS first_line,
                  arg_min(release_id, (release_id, line_no)) AS first_release FROM k GROUP BY cve_id),
alerts AS (
  SELECT cve_id, release_id, line_no, vendor,
    row_number() OVER (PARTITION BY cve_id ORDER BY release_id, line_no) AS rn
  FROM k WHERE known)
SELECT a.cve_id, a.release_id, a.line_no, a.vendor,
  (a.release_id = f.first_release AND a.line_no = f.first_line) AS newly_listed
FROM alerts a JOIN firsts f ON a.cve_id = f.cve_id WHERE a.rn = 1
