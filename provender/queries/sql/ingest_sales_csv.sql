-- uses: landed_fields
SELECT file_id, line_no,
       max(words) FILTER (name = 'inventoryid') AS inventory_id,
       max(whole) FILTER (name = 'store') AS store,
       max(whole) FILTER (name = 'brand') AS brand,
       max(words) FILTER (name = 'description') AS description,
       coalesce(max(amount) FILTER (name = 'salesquantity'), 0) AS sales_quantity,
       coalesce(max(amount) FILTER (name = 'salesdollars'), 0) AS sales_dollars,
       coalesce(max(amount) FILTER (name = 'salesprice'), 0) AS sales_price,
       max(day) FILTER (name = 'salesdate') AS sales_date,
       max(amount) FILTER (name = 'volume') AS volume,
       try_cast(max(whole) FILTER (name = 'classification') AS INT) AS classification,
       coalesce(max(amount) FILTER (name = 'excisetax'), 0) AS excise_tax,
       max(whole) FILTER (name = 'vendorno') AS vendor_number,
       max(words) FILTER (name = 'vendorname') AS vendor_name,
       (4 - count(amount) FILTER (
           name IN ('salesquantity', 'salesdollars', 'salesprice', 'excisetax')))::INT
           AS zeroed_measures
FROM landed_fields
WHERE source_name = 'sales'
GROUP BY file_id, line_no
