-- uses: sku_profit
WITH latest AS (
    FROM vendor_quotes WHERE vendor_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vendor_number, brand ORDER BY row_no DESC) = 1
), best AS (
    SELECT brand, min(unit_cost) AS quote FROM latest
    WHERE unit_cost > 0 AND max_units > 0 GROUP BY brand
)
SELECT vendor_number, brand,
       (earned * 10000)::DOUBLE / (units_out * 10000)::DOUBLE AS average_price,
       unit_price AS purchase_price, (average_price - unit_price) * units_out AS price_effect,
       (units_out - units_in) * unit_price AS stock_effect,
       spent::DOUBLE / units_out AS break_even_price,
       (earned * 10000)::DOUBLE / (units_in * 10000)::DOUBLE AS break_even_cost,
       quote::DOUBLE AS best_quote,
       CASE WHEN average_price >= unit_price THEN 'buy_less'
            WHEN best_quote <= break_even_cost THEN 'renegotiate' ELSE 'reprice' END AS action
FROM sku_profit LEFT JOIN best USING (brand)
WHERE earned > 50000 AND margin > -100 AND margin < 0 AND units_in > 0 AND units_out > 0
