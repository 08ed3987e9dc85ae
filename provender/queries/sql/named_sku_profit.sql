-- uses: sku_profit, vendor_name_map
SELECT k.*, vendor_name
FROM sku_profit k LEFT JOIN vendor_name_map USING (vendor_number)
