-- uses: named_sku_profit
SELECT vendor_name, count(*) AS sku_count, round(sum(spent), 2)::DOUBLE AS total_procured,
       round(fsum(unsold)::DECIMAL(38, 8), 2)::DOUBLE AS total_unsold,
       round((100 * fsum(unsold) / nullif(sum(spent), 0))::DECIMAL(38, 9), 1)::DOUBLE
           AS unsold_ratio_pct
FROM named_sku_profit
WHERE bought AND spent > 1000
GROUP BY vendor_name
HAVING unsold_ratio_pct > 20
