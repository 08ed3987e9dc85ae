WITH supply AS (
    SELECT *, sum(units) OVER (
        PARTITION BY store, brand ORDER BY day NULLS FIRST, row_no) AS supplied
    FROM (
        SELECT store, brand, receiving_date AS day, row_no, quantity AS units,
               purchase_price AS price
        FROM purchases WHERE quantity > 0 AND purchase_price > 0 AND receiving_date IS NOT NULL
        UNION ALL
        SELECT store, brand, NULL, row_no, on_hand, NULL FROM begin_inventory WHERE on_hand > 0
    )
), demand AS (
    SELECT *, sum(sales_quantity) OVER (PARTITION BY store, brand ORDER BY sales_date, row_no)
               AS sold
    FROM store_sales
    WHERE store IS NOT NULL AND brand IS NOT NULL AND sales_date IS NOT NULL AND sales_quantity > 0
), draws AS (
    SELECT d.row_no, price,
           least(sold, supplied) - greatest(sold - sales_quantity, supplied - units) AS drawn
    FROM demand d
    JOIN supply s ON s.store = d.store AND s.brand = d.brand
                 AND supplied > sold - sales_quantity AND supplied - units < sold
), per_sale AS (
    SELECT row_no, sum(drawn) FILTER (price IS NULL) AS opening, sum(drawn) AS covered,
           sum(drawn) FILTER (price IS NOT NULL) AS costed, sum(drawn::DOUBLE * price) AS cost
    FROM draws GROUP BY row_no
)
SELECT brand, strftime(sales_date, '%Y-%m') AS year_month,
       sum(sales_quantity)::DOUBLE AS units_sold,
       coalesce(sum(opening), 0)::DOUBLE AS opening_units,
       coalesce(sum(costed), 0)::DOUBLE AS costed_units,
       sum(sales_quantity - coalesce(covered, 0))::DOUBLE AS uncovered_units,
       coalesce(sum(cost), 0) AS cost_of_sales,
       coalesce(sum(sales_dollars::DOUBLE * costed / sales_quantity), 0) AS costed_revenue
FROM demand LEFT JOIN per_sale USING (row_no)
GROUP BY brand, year_month
