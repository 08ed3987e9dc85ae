-- uses: described_sku_profit
SELECT vendor_number, vendor_name, brand, description, actual_price,
       units_out::DOUBLE AS total_sales_quantity, earned::DOUBLE AS total_sales_dollars
FROM described_sku_profit
WHERE NOT bought
