WITH k AS (SELECT *, upper(regexp_replace("cveID", '^\s+|\s+$', '', 'g')) AS cve_id FROM bronze),
o AS (SELECT *, row_number() OVER (PARTITION BY cve_id ORDER BY release_id DESC, line_no DESC) AS rn,
             count(DISTINCT line_no) OVER (PARTITION BY cve_id) AS versions,
             min(release_id) OVER (PARTITION BY cve_id) AS first_release_id FROM k)
SELECT cve_id, release_id, line_no, CAST(versions AS BIGINT) AS versions, first_release_id, "vendorProject", "product", "vulnerabilityName", "dateAdded", "shortDescription", "requiredAction", "dueDate", "knownRansomwareCampaignUse", "notes", "cwes" FROM o WHERE rn = 1
