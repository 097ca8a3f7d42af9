WITH cut AS (
  SELECT release_id,
    lag(CAST(timezone('UTC', published_at) AS DATE)) OVER (ORDER BY release_id) - INTERVAL 28 DAY AS cutoff
  FROM releases),
r AS (
  SELECT CAST(date_trunc('week', CAST(strptime(b."dateAdded", '%Y-%m-%d') AS DATE)) AS DATE) AS week_start,
    coalesce(CAST(strptime(b."dateAdded", '%Y-%m-%d') AS DATE) < c.cutoff, false) AS late
  FROM bronze b LEFT JOIN cut c ON b.release_id = c.release_id)
SELECT week_start, CAST(count(*) FILTER (WHERE NOT late) AS BIGINT) AS additions,
  CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_dropped
FROM r GROUP BY week_start
