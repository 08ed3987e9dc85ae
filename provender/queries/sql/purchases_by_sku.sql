-- uses: exact_purchases
SELECT vendor_number, brand, description, unit_price AS purchase_price,
       units::DOUBLE AS total_purchase_quantity, cost::DOUBLE AS total_purchase_dollars,
       unpriced AS zero_price_rows_excluded
FROM exact_purchases
