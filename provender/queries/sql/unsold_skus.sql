-- uses: described_sku_profit
SELECT vendor_number, brand, vendor_name, description, round(spent, 2)::DOUBLE AS total_purchased,
       round(earned, 2)::DOUBLE AS total_sold,
       round(unsold::DECIMAL(38, 9), 2)::DOUBLE AS unsold_value,
       round((100 * sell_through)::DECIMAL(38, 9), 1)::DOUBLE AS sell_through_pct,
       CASE WHEN sell_through < 0.80 THEN 'Critical — <80% sold'
            WHEN sell_through < 0.90 THEN 'At risk — 80–90% sold'
            WHEN sell_through < 0.95 THEN 'Monitor — 90–95% sold'
            ELSE 'Healthy — >95% sold' END AS sell_through_status,
       (rank() OVER (ORDER BY unsold::DECIMAL(38, 8) DESC))::INT AS unsold_rank
FROM described_sku_profit
WHERE bought AND unsold > 0
ORDER BY unsold_rank, vendor_number, brand
LIMIT 15
