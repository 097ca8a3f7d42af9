WITH lines AS (SELECT DISTINCT release_id, line_no, upper(regexp_replace("cveID", '^\s+|\s+$', '', 'g')) AS k, "knownRansomwareCampaignUse" AS v FROM bronze),
o AS (SELECT *, lag(v) OVER (PARTITION BY k ORDER BY release_id, line_no) AS pv,
             row_number() OVER (PARTITION BY k ORDER BY release_id, line_no) AS rn FROM lines)
SELECT k AS cve_id, release_id, line_no, pv AS previous_value FROM o
WHERE v = 'Known' AND rn > 1 AND (pv IS NULL OR pv <> 'Known')
