-- Sales totals per SKU, still as decimals.
SELECT vendor_no AS vendor_number, brand,
       first(wording ORDER BY row_no) FILTER (wording <> '') AS description,
       coalesce(sum(sales_quantity), 0) AS units, coalesce(sum(sales_dollars), 0) AS revenue,
       coalesce(sum(sales_price), 0) AS prices, coalesce(sum(excise_tax), 0) AS tax
FROM (
    SELECT *, regexp_replace(description, '^[\s\v\pZ\x85]+|[\s\v\pZ\x85]+$', '', 'g') AS wording
    FROM store_sales
)
WHERE vendor_no IS NOT NULL AND brand IS NOT NULL
GROUP BY vendor_no, brand
