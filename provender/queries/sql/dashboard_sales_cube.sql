SELECT grouping(vendor_no, store, year_month)::INT AS total_level,
       vendor_no AS vendor_number, store, year_month, count(*) AS sale_rows,
       coalesce(sum(sales_quantity), 0)::DOUBLE AS units,
       coalesce(sum(sales_dollars), 0)::DOUBLE AS revenue, count(DISTINCT brand) AS brand_count
FROM (SELECT *, strftime(sales_date, '%Y-%m') AS year_month FROM store_sales)
GROUP BY CUBE (vendor_no, store, year_month)
HAVING count(*) > 0
