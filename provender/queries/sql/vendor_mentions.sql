-- Every use of a vendor number, with the name as stored.
SELECT * FROM (
    SELECT vendor_number, vendor_name FROM purchases
    UNION ALL SELECT vendor_no, vendor_name FROM store_sales
    UNION ALL SELECT vendor_number, vendor_name FROM vendor_invoice
)
WHERE vendor_number IS NOT NULL
