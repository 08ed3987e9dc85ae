-- uses: lead_time_statistics
WITH days AS (
    SELECT vendor_no AS vendor_number, brand, sales_date, sum(sales_quantity)::DOUBLE AS units
    FROM store_sales
    WHERE vendor_no IS NOT NULL AND brand IS NOT NULL AND sales_date IS NOT NULL
      AND sales_quantity > 0
    GROUP BY ALL
), period AS (
    SELECT generate_series(min(sales_date), max(sales_date), INTERVAL 1 DAY)::DATE[] FROM days
), spread AS (
    SELECT vendor_number, brand, avg(coalesce(units, 0)) AS avg_daily_demand,
           var_pop(coalesce(units, 0)) AS demand_variance
    FROM (SELECT *, unnest((FROM period)) AS sales_date
          FROM (SELECT DISTINCT vendor_number, brand FROM days))
    LEFT JOIN days USING (vendor_number, brand, sales_date)
    GROUP BY vendor_number, brand
)
SELECT spread.*,
       1.65 * sqrt(avg_lead_time_days * demand_variance + lead_time_variance * avg_daily_demand ^ 2)
           AS buffer_units,
       avg_lead_time_days * avg_daily_demand + buffer_units AS reorder_point
FROM spread JOIN lead_time_statistics USING (vendor_number)
