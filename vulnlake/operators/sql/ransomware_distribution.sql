SELECT ransomware_known, CAST(count(*) AS BIGINT) AS count,
  round_even(CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () * 100 * 10, 0) / 10 AS percent
FROM std WHERE ransomware_known IS NOT NULL GROUP BY ransomware_known
