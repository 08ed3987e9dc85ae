-- uses: described_sku_profit
SELECT vendor_number, vendor_name, brand, description, round(earned, 2)::DOUBLE AS annual_sales,
       round(spent, 2)::DOUBLE AS annual_cost, round(profit, 2)::DOUBLE AS gross_profit,
       round(margin::DECIMAL(38, 9), 2)::DOUBLE AS margin_pct,
       (rank() OVER (ORDER BY margin))::INT AS worst_margin_rank
FROM described_sku_profit
WHERE bought AND earned > 50000 AND margin > -100 AND margin < 0
ORDER BY margin, vendor_number, brand
LIMIT 10
