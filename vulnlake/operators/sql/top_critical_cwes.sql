SELECT cwe, CAST(count(*) AS BIGINT) AS count FROM tokens WHERE cwe IS NOT NULL AND is_critical GROUP BY cwe ORDER BY count DESC, cwe LIMIT 3
