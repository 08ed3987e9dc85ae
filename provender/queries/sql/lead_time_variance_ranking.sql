-- uses: first_deliveries, names_by_orders
WITH vendors AS (
    SELECT vendor_number, count(po_number) AS total_pos, count(*) AS orders,
           count(*) FILTER (days <= 14) AS punctual, avg(days) AS mean, min(days) AS min_lead_days,
           max(days) AS max_lead_days,
           round(var_pop(days)::DECIMAL(38, 9), 2)::DOUBLE AS lead_time_variance
    FROM first_deliveries GROUP BY vendor_number HAVING total_pos >= 5
)
SELECT vendor_number, order_name AS vendor_name, total_pos,
       round(mean::DECIMAL(38, 9), 1)::DOUBLE AS avg_lead_days,
       min_lead_days, max_lead_days, lead_time_variance,
       round((100 * punctual / orders)::DECIMAL(38, 9), 1)::DOUBLE AS otif_rate_pct,
       CASE WHEN 100 * punctual >= 95 * orders THEN 'TIER_1_RELIABLE'
            WHEN 100 * punctual >= 80 * orders THEN 'TIER_2_ACCEPTABLE'
            ELSE 'TIER_3_AT_RISK' END AS reliability_tier,
       (rank() OVER (ORDER BY lead_time_variance DESC))::INT AS variance_rank
FROM vendors LEFT JOIN names_by_orders USING (vendor_number)
ORDER BY lead_time_variance DESC, vendor_number NULLS LAST
LIMIT 15
