SELECT product, CAST(count(*) AS BIGINT) AS count FROM rows_ WHERE product IS NOT NULL  GROUP BY product ORDER BY count DESC, product LIMIT 10
