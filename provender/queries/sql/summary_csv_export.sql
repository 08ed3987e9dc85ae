-- uses: described_sku_profit
SELECT row_number() OVER (ORDER BY spent DESC, earned DESC, vendor_number, brand) AS file_position,
       vendor_number, brand, vendor_name, description, spent::DOUBLE AS total_purchase_dollars,
       earned::DOUBLE AS total_sales_dollars, margin AS profit_margin, row_type
FROM described_sku_profit
