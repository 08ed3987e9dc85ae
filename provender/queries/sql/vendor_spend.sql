-- Spend per vendor, rounded to cents per stored name, with the name that has the most.
SELECT vendor_number,
       first(vendor_name ORDER BY round(dollars, 2) DESC, vendor_name NULLS LAST) AS vendor_name,
       sum(round(dollars, 2)) AS spend, sum(dollars) AS unrounded
FROM (
    SELECT vendor_number, vendor_name, coalesce(sum(dollars), 0) AS dollars
    FROM purchases WHERE purchase_price > 0 GROUP BY ALL
)
GROUP BY vendor_number
