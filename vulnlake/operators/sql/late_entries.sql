SELECT b.line_no, b.release_id, b."cveID", CAST(strptime(b."dateAdded", '%Y-%m-%d') AS DATE) AS date_added,
  CAST(CAST(timezone('UTC', r.published_at) AS DATE) - CAST(strptime(b."dateAdded", '%Y-%m-%d') AS DATE) AS INTEGER) AS lag_days
FROM bronze b JOIN releases r ON b.release_id = r.release_id
WHERE CAST(timezone('UTC', r.published_at) AS DATE) - CAST(strptime(b."dateAdded", '%Y-%m-%d') AS DATE) > 30
