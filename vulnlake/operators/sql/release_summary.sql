WITH b AS (SELECT release_id, CAST(strptime("dateAdded", '%Y-%m-%d') AS DATE) AS d FROM bronze)
SELECT r.release_id, r.catalog_version, r.published_at,
  CAST(count(b.d) AS BIGINT) AS rows, min(b.d) AS first_date_added, max(b.d) AS last_date_added,
  CAST(count(*) FILTER (WHERE CAST(timezone('UTC', r.published_at) AS DATE) - b.d > 30) AS BIGINT) AS late_rows,
  CAST(count(*) FILTER (WHERE b.d > CAST(timezone('UTC', r.published_at) AS DATE)) AS BIGINT) AS early_rows
FROM releases r LEFT JOIN b ON b.release_id = r.release_id
GROUP BY r.release_id, r.catalog_version, r.published_at
