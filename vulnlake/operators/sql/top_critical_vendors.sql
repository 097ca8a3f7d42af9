SELECT vendor, CAST(count(*) AS BIGINT) AS count FROM rows_ WHERE vendor IS NOT NULL AND is_critical GROUP BY vendor ORDER BY count DESC, vendor LIMIT 3
