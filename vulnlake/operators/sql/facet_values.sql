SELECT DISTINCT 'year' AS facet, CAST(year_added AS VARCHAR) AS value FROM rows_ WHERE year_added IS NOT NULL
UNION ALL SELECT DISTINCT 'risk_level', risk_level FROM rows_ WHERE risk_level IS NOT NULL
UNION ALL SELECT DISTINCT 'vendor', vendor FROM rows_ WHERE vendor IS NOT NULL
