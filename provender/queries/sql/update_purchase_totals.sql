-- uses: ingest_purchases_csv
WITH lines AS (
    SELECT *, coalesce(purchase_price, 0) <> 0 AS costed,
           regexp_replace(description, '^[\s\v\pZ\x85]+|[\s\v\pZ\x85]+$', '', 'g') AS wording
    FROM (FROM purchases UNION ALL BY NAME FROM ingest_purchases_csv)
    WHERE vendor_number IS NOT NULL AND brand IS NOT NULL
)
SELECT vendor_number, brand,
       first(wording ORDER BY file_id NULLS FIRST, line_no, row_no)
           FILTER (costed AND wording <> '') AS description,
       CASE WHEN sum(quantity) FILTER (costed) > 0
            THEN coalesce(sum(dollars) FILTER (costed), 0)::DOUBLE / sum(quantity) FILTER (costed)
            ELSE avg(lines.purchase_price) FILTER (costed) END AS purchase_price,
       coalesce(sum(quantity) FILTER (costed), 0)::DOUBLE AS total_purchase_quantity,
       coalesce(sum(dollars) FILTER (costed), 0)::DOUBLE AS total_purchase_dollars,
       count(*) FILTER (NOT costed) AS zero_price_rows_excluded,
       count(file_id) FILTER (costed) AS landed_cost_lines,
       count(row_no) FILTER (costed) = 0 AS is_new
FROM lines
GROUP BY vendor_number, brand
HAVING bool_or(costed)
