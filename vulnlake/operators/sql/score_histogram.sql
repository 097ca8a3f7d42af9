WITH b AS (
  SELECT CASE WHEN min(cvss_score) = max(cvss_score) THEN min(cvss_score) - 0.5 ELSE min(cvss_score) END AS lo,
         CASE WHEN min(cvss_score) = max(cvss_score) THEN max(cvss_score) + 0.5 ELSE max(cvss_score) END AS hi,
         avg(cvss_score) AS mean_score, quantile_cont(cvss_score, 0.5) AS median_score
  FROM rows_ HAVING count(*) > 0),
bins AS (SELECT CAST(g.generate_series AS INTEGER) AS bin FROM generate_series(1, 20) g),
c AS (SELECT least(greatest(CAST(floor((cvss_score - b.lo) * 20.0 / (b.hi - b.lo)) AS INTEGER) + 1, 1), 20) AS bin, count(*) AS n
      FROM rows_, b GROUP BY 1)
SELECT bins.bin, b.lo + (bins.bin - 1) * ((b.hi - b.lo) / 20.0) AS lower,
  CASE WHEN bins.bin = 20 THEN b.hi ELSE b.lo + bins.bin * ((b.hi - b.lo) / 20.0) END AS upper,
  CAST(coalesce(c.n, 0) AS BIGINT) AS count, b.mean_score, b.median_score
FROM b CROSS JOIN bins LEFT JOIN c ON c.bin = bins.bin
