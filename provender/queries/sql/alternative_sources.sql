-- uses: exact_purchases
SELECT own.vendor_number, own.brand, own.unit_price AS purchase_price,
       own.units::DOUBLE AS total_purchase_quantity, count(other.brand) AS alternative_count,
       first(other.vendor_number ORDER BY other.unit_price, other.vendor_number) AS best_vendor,
       min(other.unit_price) AS best_price, best_price * own.units AS cost_at_best_price
FROM exact_purchases own
LEFT JOIN exact_purchases other
    ON other.brand = own.brand AND other.vendor_number <> own.vendor_number
   AND other.unit_price > 0 AND other.units > 0
WHERE own.vendor_number IN (
    SELECT vendor_number FROM exact_purchases
    GROUP BY vendor_number ORDER BY sum(cost) DESC, vendor_number LIMIT 5)
GROUP BY own.vendor_number, own.brand, own.unit_price, own.units
