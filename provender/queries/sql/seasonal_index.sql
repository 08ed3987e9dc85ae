WITH months AS (
    SELECT strftime(sales_date, '%Y-%m') AS year_month, coalesce(sum(sales_dollars), 0) AS dollars
    FROM store_sales
    WHERE vendor_no IS NOT NULL AND brand IS NOT NULL AND sales_date IS NOT NULL
    GROUP BY year_month
)
SELECT year_month, dollars::DOUBLE AS monthly_sales,
       CASE WHEN base > 0 THEN 100 * dollars::DOUBLE / base END AS sales_index,
       CASE WHEN base > 0 THEN 100 * (dollars - base)::DOUBLE / base END AS change_pct
FROM (SELECT *, arg_min(dollars, year_month) OVER (PARTITION BY year_month[:4]) AS base FROM months)
