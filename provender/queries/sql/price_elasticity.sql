SELECT brand, count(*) AS observations,
       regr_slope(ln(sales_quantity), ln(sales_price)) AS elasticity,
       regr_intercept(ln(sales_quantity), ln(sales_price)) AS intercept,
       corr(ln(sales_quantity), ln(sales_price)) ^ 2 AS r_squared
FROM store_sales
WHERE brand IS NOT NULL AND sales_quantity > 0 AND sales_price > 0
GROUP BY brand
HAVING count(*) >= 30 AND count(DISTINCT sales_price) > 1 AND count(DISTINCT sales_quantity) > 1
