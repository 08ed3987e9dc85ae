SELECT vendor_number, coalesce(sum(freight), 0)::DOUBLE AS freight_cost, count(*) AS invoice_rows
FROM vendor_invoice
WHERE vendor_number IS NOT NULL
GROUP BY vendor_number
