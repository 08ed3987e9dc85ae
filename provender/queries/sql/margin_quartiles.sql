-- uses: sku_profit
SELECT quartile, count(*) AS sku_count,
       round(min(margin)::DECIMAL(38, 9), 1)::DOUBLE AS min_margin_pct,
       round(avg(margin)::DECIMAL(38, 9), 1)::DOUBLE AS avg_margin_pct,
       round(max(margin)::DECIMAL(38, 9), 1)::DOUBLE AS max_margin_pct
FROM (
    SELECT margin, (ntile(4) OVER (ORDER BY margin))::INT AS quartile
    FROM sku_profit WHERE bought AND earned > 0 AND margin BETWEEN -100 AND 100
)
GROUP BY quartile
