SELECT cwe, CAST(count(*) AS BIGINT) AS count FROM tokens GROUP BY cwe ORDER BY count DESC, cwe LIMIT 20
