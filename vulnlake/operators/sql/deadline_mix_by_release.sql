SELECT release_id, days_to_due, CAST(count(*) AS BIGINT) AS rows FROM feat GROUP BY release_id, days_to_due
