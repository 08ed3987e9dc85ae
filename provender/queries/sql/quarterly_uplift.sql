WITH quarters AS (
    SELECT year(sales_date)::INT AS sales_year, quarter(sales_date)::INT AS sales_quarter,
           coalesce(sum(sales_dollars), 0) AS dollars
    FROM store_sales
    WHERE vendor_no IS NOT NULL AND brand IS NOT NULL AND sales_date IS NOT NULL
    GROUP BY ALL
)
SELECT sales_year, sales_quarter, dollars::DOUBLE AS quarterly_sales,
       CASE WHEN base > 0 THEN 100 * (dollars - base)::DOUBLE / base END AS uplift_pct
FROM (SELECT *, arg_min(dollars, sales_quarter) OVER (PARTITION BY sales_year) AS base
      FROM quarters)
