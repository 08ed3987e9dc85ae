-- Purchase totals per SKU, still as decimals.
WITH lines AS (
    SELECT *, coalesce(purchase_price, 0) <> 0 AS costed,
           regexp_replace(description, '^[\s\v\pZ\x85]+|[\s\v\pZ\x85]+$', '', 'g') AS wording
    FROM purchases
    WHERE vendor_number IS NOT NULL AND brand IS NOT NULL
)
SELECT vendor_number, brand,
       first(wording ORDER BY row_no) FILTER (costed AND wording <> '') AS description,
       coalesce(sum(quantity) FILTER (costed), 0) AS units,
       coalesce(sum(dollars) FILTER (costed), 0) AS cost,
       CASE WHEN units > 0 THEN (cost * 10000)::DOUBLE / (units * 10000)::DOUBLE
            ELSE avg(purchase_price) FILTER (costed) END AS unit_price,
       count(*) FILTER (NOT costed) AS unpriced
FROM lines
GROUP BY vendor_number, brand
HAVING bool_or(costed)
