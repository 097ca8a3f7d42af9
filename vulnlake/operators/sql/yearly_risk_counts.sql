SELECT year_added, risk_level, CAST(count(*) AS BIGINT) AS count FROM rows_ GROUP BY year_added, risk_level
