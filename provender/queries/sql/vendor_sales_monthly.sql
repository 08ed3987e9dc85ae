-- uses: monthly_sales, vendor_name_map
SELECT vendor_number, brand, year_month, monthly_quantity, monthly_dollars, vendor_name
FROM monthly_sales LEFT JOIN vendor_name_map USING (vendor_number)
