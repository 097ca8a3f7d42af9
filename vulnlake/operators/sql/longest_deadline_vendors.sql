SELECT vendor, avg(days_to_due) AS mean_days_to_due FROM rows_ WHERE vendor IS NOT NULL
GROUP BY vendor ORDER BY mean_days_to_due DESC NULLS LAST, vendor LIMIT 10
