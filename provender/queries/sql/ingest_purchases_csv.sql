-- uses: landed_fields
SELECT file_id, line_no,
       max(words) FILTER (name = 'inventoryid') AS inventory_id,
       max(whole) FILTER (name = 'store') AS store,
       max(whole) FILTER (name = 'vendornumber') AS vendor_number,
       max(words) FILTER (name = 'vendorname') AS vendor_name,
       max(whole) FILTER (name = 'brand') AS brand,
       max(words) FILTER (name = 'description') AS description,
       max(whole) FILTER (name = 'ponumber') AS po_number,
       max(day) FILTER (name = 'podate') AS po_date,
       max(day) FILTER (name = 'receivingdate') AS receiving_date,
       max(day) FILTER (name = 'invoicedate') AS invoice_date,
       max(day) FILTER (name = 'paydate') AS pay_date,
       max(amount) FILTER (name = 'purchaseprice') AS purchase_price,
       coalesce(max(amount) FILTER (name = 'quantity'), 0) AS quantity,
       coalesce(max(amount) FILTER (name = 'dollars'), 0) AS dollars,
       try_cast(max(whole) FILTER (name = 'classification') AS INT) AS classification
FROM landed_fields
WHERE source_name = 'purchases'
GROUP BY file_id, line_no
