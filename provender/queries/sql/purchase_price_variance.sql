-- uses: exact_purchases
WITH listed AS (
    SELECT vendor_number, brand, purchase_price AS list_price FROM purchase_prices
    WHERE purchase_price > 0
    QUALIFY row_number() OVER (PARTITION BY vendor_number, brand ORDER BY row_no DESC) = 1
)
SELECT vendor_number, brand, units::DOUBLE AS total_purchase_quantity, unit_price AS purchase_price,
       list_price::DOUBLE AS list_cost,
       round(cost - units * list_price, 2)::DOUBLE AS variance_dollars,
       round((100 * (unit_price / list_price - 1))::DECIMAL(38, 9), 2)::DOUBLE AS variance_pct
FROM exact_purchases JOIN listed USING (vendor_number, brand)
WHERE units > 0
