-- uses: cleaned_prices
SELECT brand, nullif(p.description, '') AS description, price::DOUBLE AS actual_price, volume,
       count(*) OVER (PARTITION BY brand) AS listed_rows,
       count(*) FILTER (volume IS NULL) OVER (PARTITION BY brand) AS unknown_volume_rows
FROM cleaned_prices p
WHERE brand IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY brand ORDER BY p.description NULLS LAST, price DESC NULLS LAST, row_no) = 1
