SELECT "vendorProject" AS vendor, CAST(count(*) AS BIGINT) AS approx_count FROM bronze
WHERE "vendorProject" IS NOT NULL GROUP BY "vendorProject" HAVING count(*) >= 0.01 * (SELECT count(*) FROM bronze)
