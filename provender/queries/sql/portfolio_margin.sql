-- uses: sku_profit
SELECT count(*) AS sku_count, coalesce(sum(earned), 0)::DOUBLE AS total_sales,
       coalesce(sum(spent), 0)::DOUBLE AS total_purchase,
       coalesce(sum(profit), 0)::DOUBLE AS gross_profit,
       100 * sum(profit)::DOUBLE / sum(earned)::DOUBLE AS margin_pct
FROM sku_profit
WHERE bought AND earned > 0
