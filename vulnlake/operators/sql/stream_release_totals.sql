WITH k AS (SELECT upper(regexp_replace("cveID", '^\s+|\s+$', '', 'g')) AS key, release_id,
                  coalesce("knownRansomwareCampaignUse" = 'Known', false) AS known FROM bronze),
per_release AS (SELECT release_id, count(*) AS n, count(*) FILTER (WHERE known) AS kn FROM k GROUP BY release_id),
firsts AS (SELECT release_id, count(*) AS ne FROM (SELECT key, min(release_id) AS release_id FROM k GROUP BY key) GROUP BY release_id)
SELECT r.release_id,
  CAST(sum(coalesce(p.n, 0)) OVER w AS BIGINT) AS rows_so_far,
  CAST(sum(coalesce(p.kn, 0)) OVER w AS BIGINT) AS known_so_far,
  CAST(sum(coalesce(f.ne, 0)) OVER w AS BIGINT) AS entries_so_far
FROM releases r LEFT JOIN per_release p ON r.release_id = p.release_id LEFT JOIN firsts f ON r.release_id = f.release_id
WINDOW w AS (ORDER BY r.release_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
