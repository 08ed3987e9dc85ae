-- The exported price list with stripped descriptions and numeric volumes.
SELECT row_no, brand, price, description,
       CASE WHEN regexp_full_match(volume, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            THEN try_cast(volume AS DOUBLE) END AS volume
FROM (
    SELECT row_no, brand, price,
           regexp_replace(description, '^[\s\v\pZ\x85]+|[\s\v\pZ\x85]+$', '', 'g') AS description,
           regexp_replace(volume, '^[\s\v\pZ\x85]+|[\s\v\pZ\x85]+$', '', 'g') AS volume
    FROM purchase_prices
)
