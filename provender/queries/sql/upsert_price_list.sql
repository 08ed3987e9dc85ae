-- uses: price_list_dedup, landed_fields
WITH lines AS (
    SELECT file_id, line_no, max(whole) FILTER (name = 'brand') AS brand,
           max(words) FILTER (name = 'description') AS description,
           max(amount) FILTER (name = 'price') AS price,
           max(amount) FILTER (name = 'volume') AS volume
    FROM landed_fields WHERE source_name = 'purchase_prices' GROUP BY file_id, line_no
), updates AS (
    FROM lines WHERE brand IS NOT NULL AND price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY brand ORDER BY file_id DESC, line_no DESC) = 1
)
SELECT brand, if(file_id IS NULL, l.description, u.description) AS description,
       coalesce(u.price::DOUBLE, l.actual_price) AS actual_price,
       if(file_id IS NULL, l.volume, u.volume::DOUBLE) AS volume, l.actual_price AS previous_price,
       file_id AS source_file_id,
       CASE WHEN file_id IS NULL THEN 'kept' WHEN listed_rows IS NULL THEN 'inserted'
            ELSE 'updated' END AS change_type
FROM price_list_dedup l FULL JOIN updates u USING (brand)
