-- uses: exact_purchases
WITH terms AS (
    SELECT vendor_number, weighted_avg(pay_date - invoice_date, dollars::DOUBLE) AS days_to_pay
    FROM purchases WHERE dollars > 0 AND pay_date - invoice_date IS NOT NULL GROUP BY vendor_number
), counted AS (
    SELECT brand, sum(on_hand) / 2 AS held
    FROM (FROM begin_inventory UNION ALL FROM end_inventory) GROUP BY brand
), supplied AS (
    SELECT brand, sum(units) AS brand_units FROM exact_purchases WHERE units > 0 GROUP BY brand
)
SELECT vendor_number, sum(cost)::DOUBLE AS purchase_dollars,
       coalesce(sum(cost::DOUBLE * held / brand_units) FILTER (units > 0), 0)
           AS average_stock_value,
       365 * average_stock_value / purchase_dollars AS days_in_stock, days_to_pay,
       days_in_stock - days_to_pay AS cash_gap_days
FROM exact_purchases
LEFT JOIN counted USING (brand)
LEFT JOIN supplied USING (brand)
LEFT JOIN terms USING (vendor_number)
GROUP BY vendor_number, days_to_pay
HAVING sum(cost) > 0
