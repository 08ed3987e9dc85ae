WITH contents AS (
    SELECT 'store_sales' AS source_name, row_no, sales_dollars AS amount,
           min(row_no) OVER (
               PARTITION BY inventory_id, store, brand, description, sales_quantity, sales_dollars,
                            sales_price, sales_date, volume, classification, excise_tax, vendor_no,
                            vendor_name) AS first_row_no
    FROM store_sales
    UNION ALL
    SELECT 'purchases', row_no, dollars,
           min(row_no) OVER (
               PARTITION BY inventory_id, store, vendor_number, vendor_name, brand, description,
                            po_number, po_date, receiving_date, invoice_date, pay_date,
                            purchase_price, quantity, dollars, classification)
    FROM purchases
    UNION ALL
    SELECT 'vendor_invoice', row_no, dollars,
           min(row_no) OVER (
               PARTITION BY vendor_number, vendor_name, po_number, quantity, dollars, freight,
               approval)
    FROM vendor_invoice
)
SELECT source_name, row_no, first_row_no,
       row_number() OVER (PARTITION BY source_name, first_row_no ORDER BY row_no) AS copy_number,
       amount::DOUBLE AS amount
FROM contents
QUALIFY copy_number > 1
