WITH moves AS (
    SELECT store, brand, day, coalesce(sum(units), 0) AS units
    FROM (
        SELECT store, brand, receiving_date AS day, quantity AS units FROM purchases
        UNION ALL SELECT store, brand, sales_date, -sales_quantity FROM store_sales
    )
    WHERE store IS NOT NULL AND brand IS NOT NULL AND year(day) = 2024
    GROUP BY store, brand, day
), calendar AS (
    SELECT store, brand,
           unnest(generate_series(min(moves.day), DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS day
    FROM moves GROUP BY store, brand
), books AS (
    SELECT store, brand, day,
           coalesce(opening, 0) + sum(units) OVER (PARTITION BY store, brand ORDER BY day) AS stock
    FROM calendar
    LEFT JOIN moves USING (store, brand, day)
    LEFT JOIN (SELECT store, brand, sum(on_hand) AS opening FROM begin_inventory GROUP BY ALL)
        USING (store, brand)
)
SELECT store, brand, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS spell_days,
       min(stock)::DOUBLE AS lowest_stock
FROM (
    SELECT *, day - (row_number() OVER (PARTITION BY store, brand ORDER BY day))::INT AS spell
    FROM books WHERE stock <= 0
)
GROUP BY store, brand, spell
