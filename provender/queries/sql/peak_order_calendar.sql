-- uses: exact_sales, monthly_sales, lead_time_statistics
WITH months AS (
    SELECT vendor_number, brand, monthly_quantity,
           ((year_month || '-01')::DATE + INTERVAL 1 YEAR)::DATE AS plan_month,
           arg_min(monthly_quantity, year_month)
               OVER (PARTITION BY vendor_number, brand, year_month[:4]) AS base
    FROM monthly_sales
    JOIN (FROM exact_sales ORDER BY units DESC, vendor_number, brand LIMIT 20)
        USING (vendor_number, brand)
)
SELECT vendor_number, brand, plan_month, monthly_quantity AS expected_quantity,
       CASE WHEN base > 0 THEN 100 * monthly_quantity / base END AS demand_index,
       (plan_month - INTERVAL 1 MONTH)::DATE + 14 AS buffer_order_date,
       plan_month - max_lead_time_days AS latest_order_date
FROM months LEFT JOIN lead_time_statistics USING (vendor_number)
