-- uses: exact_purchases
SELECT vendor_number, brand, count(*) AS excluded_rows,
       count(*) - count(purchase_price) AS null_price_rows,
       coalesce(sum(quantity), 0)::DOUBLE AS excluded_quantity,
       coalesce(sum(dollars), 0)::DOUBLE AS excluded_dollars, count(cost) > 0 AS has_cost_basis
FROM purchases LEFT JOIN exact_purchases USING (vendor_number, brand)
WHERE purchase_price IS NULL OR purchase_price = 0
GROUP BY vendor_number, brand
