WITH costs AS (
    SELECT vendor_number, brand, receiving_date, arg_max(purchase_price, row_no) AS cost
    FROM purchases WHERE purchase_price > 0 AND receiving_date IS NOT NULL GROUP BY ALL
), sales AS (
    FROM store_sales
    WHERE vendor_no IS NOT NULL AND brand IS NOT NULL AND sales_date IS NOT NULL
      AND sales_price IS NOT NULL AND sales_quantity > 0
)
SELECT vendor_no AS vendor_number, s.brand, count(*) AS sale_rows, count(cost) AS costed_rows,
       count(*) FILTER (sales_price < cost) AS below_cost_rows,
       coalesce(sum((cost::DOUBLE - sales_price) * sales_quantity) FILTER (sales_price < cost), 0)
           AS loss_dollars,
       max(sales_date) FILTER (sales_price < cost) AS last_loss_date
FROM sales s
ASOF LEFT JOIN costs c
    ON c.vendor_number = s.vendor_no AND c.brand = s.brand AND s.sales_date >= c.receiving_date
GROUP BY vendor_no, s.brand
