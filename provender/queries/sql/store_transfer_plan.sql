WITH busiest AS (
    SELECT make_date(year(sales_date), 12, 31) AS last_day FROM store_sales
    WHERE sales_quantity > 0 AND brand IS NOT NULL AND sales_date IS NOT NULL
    GROUP BY last_day ORDER BY count(*) DESC, last_day DESC LIMIT 1
), pace AS (
    SELECT store, brand, sum(sales_quantity) AS units FROM store_sales
    WHERE sales_quantity > 0 AND (SELECT last_day FROM busiest) - sales_date BETWEEN 0 AND 90
    GROUP BY ALL
), counted AS (
    SELECT store, brand, sum(on_hand) AS on_hand FROM end_inventory GROUP BY ALL
), shelves AS (
    SELECT store, brand, greatest(floor(on_hand), 0)::BIGINT AS stock,
           ceil(coalesce(units, 0) * 2 / 13)::BIGINT - stock AS need,
           stock - ceil(coalesce(units, 0) * 8 / 13)::BIGINT AS spare
    FROM pace FULL JOIN counted USING (store, brand)
    WHERE store IS NOT NULL AND brand IS NOT NULL
), givers AS (
    SELECT *, sum(spare) OVER (PARTITION BY brand ORDER BY spare DESC, store) AS upto
    FROM shelves WHERE spare > 0
), takers AS (
    SELECT *, sum(need) OVER (PARTITION BY brand ORDER BY need DESC, store) AS upto
    FROM shelves WHERE need > 0
)
SELECT brand, g.store AS from_store, t.store AS to_store,
       (least(g.upto, t.upto) - greatest(g.upto - g.spare, t.upto - t.need))::BIGINT AS units
FROM givers g JOIN takers t USING (brand)
WHERE units > 0
