-- uses: ingest_sales_csv
SELECT vendor_number, brand, strftime(sales_date, '%Y-%m') AS year_month,
       coalesce(sum(sales_quantity), 0)::DOUBLE AS monthly_quantity,
       coalesce(sum(sales_dollars), 0)::DOUBLE AS monthly_dollars, count(file_id) AS landed_rows
FROM (SELECT *, vendor_no AS vendor_number FROM store_sales UNION ALL BY NAME FROM ingest_sales_csv)
WHERE vendor_number IS NOT NULL AND brand IS NOT NULL AND sales_date IS NOT NULL
GROUP BY ALL
