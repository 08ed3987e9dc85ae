WITH entries(store, brand, kind, units) AS (
    SELECT store, brand, 'opening', on_hand FROM begin_inventory
    UNION ALL SELECT store, brand, 'closing', on_hand FROM end_inventory
    UNION ALL SELECT store, brand, 'received', quantity FROM purchases
              WHERE coalesce(year(receiving_date), 2024) = 2024
    UNION ALL SELECT store, brand, 'sold', sales_quantity FROM store_sales
              WHERE coalesce(year(sales_date), 2024) = 2024
), totals AS (
    SELECT store, brand, coalesce(sum(units) FILTER (kind = 'opening'), 0) AS opening,
           coalesce(sum(units) FILTER (kind = 'received'), 0) AS received,
           coalesce(sum(units) FILTER (kind = 'sold'), 0) AS sold,
           coalesce(sum(units) FILTER (kind = 'closing'), 0) AS closing
    FROM entries WHERE store IS NOT NULL AND brand IS NOT NULL GROUP BY store, brand
)
SELECT store, brand, opening::DOUBLE AS opening_units, received::DOUBLE AS received_units,
       sold::DOUBLE AS sold_units, (opening + received - sold)::DOUBLE AS expected_units,
       closing::DOUBLE AS closing_units,
       (opening + received - sold - closing)::DOUBLE AS missing_units
FROM totals
