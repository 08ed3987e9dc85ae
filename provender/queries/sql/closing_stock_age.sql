WITH stock AS (
    SELECT store, brand, sum(on_hand) AS units FROM end_inventory
    WHERE store IS NOT NULL AND brand IS NOT NULL GROUP BY store, brand HAVING units > 0
), layers AS (
    SELECT brand, DATE '2024-12-31' - receiving_date AS age,
           sum(quantity) OVER (PARTITION BY store, brand ORDER BY receiving_date DESC, row_no)
               - quantity AS newer,
           greatest(0, least(quantity, units - newer)) AS kept
    FROM purchases JOIN stock USING (store, brand)
    WHERE quantity > 0 AND receiving_date <= DATE '2024-12-31'
)
SELECT brand, units::DOUBLE AS closing_units,
       coalesce(sum(kept) FILTER (age <= 30), 0)::DOUBLE AS units_0_30,
       coalesce(sum(kept) FILTER (age BETWEEN 31 AND 90), 0)::DOUBLE AS units_31_90,
       coalesce(sum(kept) FILTER (age BETWEEN 91 AND 180), 0)::DOUBLE AS units_91_180,
       coalesce(sum(kept) FILTER (age > 180), 0)::DOUBLE AS units_over_180,
       (units - coalesce(sum(kept), 0))::DOUBLE AS units_without_receipt
FROM (SELECT brand, sum(units) AS units FROM stock GROUP BY brand) LEFT JOIN layers USING (brand)
GROUP BY brand, units
