SELECT source_name, row_no,
       (row_number() OVER (PARTITION BY source_name ORDER BY row_no))::INT AS sample_position,
       amount::DOUBLE AS amount
FROM (
    SELECT 'purchases' AS source_name, row_no, dollars AS amount FROM purchases
    UNION ALL SELECT 'store_sales', row_no, sales_dollars FROM store_sales
    UNION ALL SELECT 'purchase_prices', row_no, price FROM purchase_prices
    UNION ALL SELECT 'vendor_invoice', row_no, dollars FROM vendor_invoice
    UNION ALL SELECT 'begin_inventory', row_no, price FROM begin_inventory
    UNION ALL SELECT 'end_inventory', row_no, price FROM end_inventory
)
QUALIFY sample_position <= 5000
