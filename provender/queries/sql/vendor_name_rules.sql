-- uses: vendor_name_map, vendor_spend, names_by_orders
SELECT vendor_number, m.vendor_name AS name_by_rows, s.vendor_name AS name_by_spend,
       order_name AS name_by_orders,
       coalesce(
           regexp_replace(name_by_spend, '^[\s\v\pZ\x85]+|[\s\v\pZ\x85]+$', '', 'g') = name_by_rows
           AND
           regexp_replace(order_name, '^[\s\v\pZ\x85]+|[\s\v\pZ\x85]+$', '', 'g') = name_by_rows,
           false) AS names_agree
FROM (SELECT DISTINCT vendor_number FROM purchases WHERE vendor_number IS NOT NULL)
LEFT JOIN vendor_name_map m USING (vendor_number)
LEFT JOIN vendor_spend s USING (vendor_number)
LEFT JOIN names_by_orders USING (vendor_number)
