-- uses: sku_profit, inventory_allocation
WITH skus AS (
    SELECT vendor_number, margin, sell_through,
           CASE WHEN allocated_value > 0 THEN spent::DOUBLE / allocated_value END AS turnover
    FROM sku_profit LEFT JOIN inventory_allocation USING (vendor_number, brand)
    WHERE bought
), cap AS (
    SELECT min(turnover) FROM (
        SELECT turnover FROM skus WHERE turnover IS NOT NULL
        QUALIFY 100 * count(*) OVER (ORDER BY turnover) >= 99 * count(*) OVER ()
    )
)
SELECT vendor_number, count(*) AS sku_count,
       avg(greatest(-100, least(100, margin))) FILTER (margin IS NOT NULL) AS avg_margin,
       avg(least(2, sell_through)) FILTER (sell_through IS NOT NULL) AS avg_sell_through,
       avg(least((FROM cap), turnover)) FILTER (turnover IS NOT NULL) AS avg_turnover,
       count(*) FILTER (margin NOT BETWEEN -100 AND 100) AS margins_capped,
       count(*) FILTER (sell_through > 2) AS sell_throughs_capped
FROM skus
GROUP BY vendor_number
