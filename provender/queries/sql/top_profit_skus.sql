-- uses: described_sku_profit
SELECT (row_number() OVER (ORDER BY profit DESC, vendor_number, brand))::INT AS profit_position,
       vendor_number, vendor_name, brand, description, earned::DOUBLE AS total_sales_dollars,
       spent::DOUBLE AS total_purchase_dollars, profit::DOUBLE AS gross_profit,
       margin AS profit_margin
FROM described_sku_profit
WHERE bought
QUALIFY profit_position <= 5
