-- uses: named_sku_profit
WITH names AS (
    SELECT vendor_name, round(fsum(unsold)::DECIMAL(38, 8), 2) AS worth, count(*) AS sku_count,
           nullif(sum(worth) OVER (), 0) AS everything,
           sum(worth) OVER (ORDER BY worth DESC, vendor_name NULLS LAST) AS running
    FROM named_sku_profit WHERE bought GROUP BY vendor_name
)
SELECT vendor_name, worth::DOUBLE AS unsold_value, sku_count,
       round((100 * worth / everything)::DECIMAL(38, 9), 2)::DOUBLE AS share_of_total_pct,
       round((100 * running / everything)::DECIMAL(38, 9), 2)::DOUBLE AS cumulative_share_pct,
       (rank() OVER (ORDER BY worth DESC))::INT AS unsold_rank
FROM names
ORDER BY worth DESC, vendor_name NULLS LAST
LIMIT 10
