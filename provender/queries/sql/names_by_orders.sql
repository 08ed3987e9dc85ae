-- uses: first_deliveries
SELECT vendor_number, order_name
FROM first_deliveries
GROUP BY vendor_number, order_name
QUALIFY row_number() OVER (
    PARTITION BY vendor_number ORDER BY count(*) DESC, order_name NULLS LAST) = 1
