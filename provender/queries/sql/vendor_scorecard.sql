-- uses: named_sku_profit, freight_allocation, lead_time_statistics, vendor_otif
WITH vendors AS (
    SELECT vendor_number, vendor_name, count(*) AS sku_count,
           sum(spent)::DOUBLE AS purchase_dollars,
           sum(earned)::DOUBLE AS sales_dollars, coalesce(sum(profit), 0)::DOUBLE AS gross_profit,
           coalesce(sum(f.freight_cost), 0) AS freight_cost, sum(excise)::DOUBLE AS excise_tax,
           sum(unsold) AS unsold_value, sum(sum(spent)) OVER () AS all_purchases
    FROM named_sku_profit LEFT JOIN freight_allocation f USING (vendor_number, brand)
    GROUP BY vendor_number, vendor_name
)
SELECT v.* EXCLUDE (all_purchases), gross_profit - freight_cost AS profit_after_freight,
       CASE WHEN all_purchases > 0 THEN 100 * purchase_dollars / all_purchases END
           AS spend_share_pct,
       avg_lead_time_days, otif_rate_pct, vendor_reliability_tier
FROM vendors v
LEFT JOIN lead_time_statistics USING (vendor_number)
LEFT JOIN vendor_otif USING (vendor_number)
