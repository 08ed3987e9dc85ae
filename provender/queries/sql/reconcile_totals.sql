-- uses: sku_profit, freight_allocation
WITH totals(measure, raw, rebuilt) AS (
    SELECT 'purchases', (SELECT sum(dollars) FROM purchases WHERE purchase_price > 0),
           (SELECT sum(spent) FROM sku_profit)
    UNION ALL SELECT 'sales', (SELECT sum(sales_dollars) FROM store_sales),
           (SELECT sum(earned) FROM sku_profit)
    UNION ALL SELECT 'freight', (SELECT sum(freight) FROM vendor_invoice),
           (SELECT sum(freight_cost)::DECIMAL(38, 4) FROM freight_allocation)
)
SELECT measure, round(coalesce(raw, 0), 2)::DOUBLE AS raw_total,
       round(coalesce(rebuilt, 0), 2)::DOUBLE AS reconstructed_total,
       abs(coalesce(raw, 0) - coalesce(rebuilt, 0)) < 0.01 AS totals_match
FROM totals
