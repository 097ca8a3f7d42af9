SELECT year_added, CAST(count(*) AS BIGINT) AS count FROM feat GROUP BY year_added ORDER BY year_added
