-- uses: listing_rows
WITH written AS (
    SELECT split, pk_id,
        any_value(feature_value) FILTER (feature = 'page_count' AND store_version = 'v2') AS pages,
        any_value(feature_value) FILTER (feature = 'scan_quality' AND store_version = 'v1') AS quality,
        any_value(feature_value) FILTER (feature = 'hand_signed' AND store_version = 'v2') AS signed
    FROM listing_rows LEFT JOIN stored_features USING (split, pk_id) GROUP BY ALL
)
SELECT split, pk_id,
    if(pages SIMILAR TO '[0-9]{1,9}', pages, NULL)::INT AS page_count,
    if(quality SIMILAR TO '[0-9]{1,9}(\.[0-9]+)?', quality, NULL)::DOUBLE AS scan_quality,
    if(signed IN ('True', 'False'), signed = 'True', NULL) AS hand_signed,
    (pages IS NOT NULL AND page_count IS NULL)::INT + (quality IS NOT NULL AND scan_quality IS NULL)::INT
        + (signed IS NOT NULL AND hand_signed IS NULL)::INT AS malformed
FROM written
