WITH opening AS (
    SELECT brand, sum(on_hand::DECIMAL(34, 4) * price) AS worth FROM begin_inventory GROUP BY brand
), closing AS (
    SELECT brand, sum(on_hand::DECIMAL(34, 4) * price) AS worth FROM end_inventory GROUP BY brand
), bought AS (
    SELECT brand FROM purchases
    WHERE brand IS NOT NULL AND vendor_number IS NOT NULL AND purchase_price <> 0
)
SELECT brand, coalesce(o.worth, 0)::DOUBLE AS begin_value,
       coalesce(c.worth, 0)::DOUBLE AS end_value,
       (coalesce(o.worth, 0) + coalesce(c.worth, 0))::DOUBLE / 2 AS avg_inventory_value,
       brand IN (FROM bought) AS has_cost_basis
FROM opening o FULL JOIN closing c USING (brand)
WHERE brand IS NOT NULL
