SELECT CAST(count(*) AS BIGINT) AS row_count, min("dateAdded") AS first_date_added, max("dateAdded") AS last_date_added FROM bronze
