-- uses: listing_rows
WITH listed AS (SELECT DISTINCT split, pk_id, true AS is_listed FROM listing_rows),
counts AS (
    SELECT store_version, feature, count(*) AS stored, count(*) - count(feature_value) AS null_values,
        count(*) - count(is_listed) AS unlisted, (SELECT count(*) FROM listed) - count(is_listed) AS missing
    FROM stored_features LEFT JOIN listed USING (split, pk_id) GROUP BY store_version, feature
)
SELECT *, null_values = 0 AND unlisted = 0 AND missing = 0 AS complete FROM counts
