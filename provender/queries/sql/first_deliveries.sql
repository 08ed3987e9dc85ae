-- Orders timed to their first receipt, null keys included.
SELECT vendor_number, po_number, min(vendor_name) AS order_name,
       (min(receiving_date) - min(po_date))::INT AS days
FROM purchases
WHERE po_date IS NOT NULL AND receiving_date IS NOT NULL
GROUP BY vendor_number, po_number
HAVING days >= 0
