SELECT vendor_no AS vendor_number, brand, strftime(sales_date, '%Y-%m') AS year_month,
       coalesce(sum(sales_quantity), 0)::DOUBLE AS monthly_quantity,
       coalesce(sum(sales_dollars), 0)::DOUBLE AS monthly_dollars, count(*) AS sale_rows
FROM store_sales
WHERE vendor_no IS NOT NULL AND brand IS NOT NULL AND sales_date IS NOT NULL
GROUP BY ALL
