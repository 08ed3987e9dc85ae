-- uses: named_sku_profit
WITH names AS (
    SELECT vendor_name, round(sum(earned), 2) AS sales, round(sum(spent), 2) AS cost,
           round(sum(profit), 2) AS gain, (100 * gain / nullif(sales, 0))::DECIMAL(38, 9) AS pct
    FROM named_sku_profit WHERE bought AND earned > 0 GROUP BY vendor_name
)
SELECT vendor_name, sales::DOUBLE AS total_sales, cost::DOUBLE AS total_purchase,
       gain::DOUBLE AS gross_profit, round(pct, 2)::DOUBLE AS margin_pct,
       (rank() OVER (ORDER BY gain DESC))::INT AS gp_rank,
       CASE WHEN pct >= 30 THEN 'High margin (≥30%)'
            WHEN pct >= 20 THEN 'Healthy margin (20–30%)'
            WHEN pct >= 0 THEN 'Low margin (0–20%)'
            ELSE 'Negative margin' END AS margin_tier
FROM names
ORDER BY gain DESC, vendor_name NULLS LAST
LIMIT 15
