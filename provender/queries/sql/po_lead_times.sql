SELECT vendor_number, po_number, min(p.po_date) AS po_date,
       min(receiving_date) AS first_receipt, max(receiving_date) AS last_receipt,
       (last_receipt - min(p.po_date))::INT AS lead_days,
       (first_receipt - min(p.po_date))::INT AS first_lead_days,
       lead_days >= 0 AS is_valid, count(*) AS line_count
FROM purchases p
WHERE vendor_number IS NOT NULL AND po_number IS NOT NULL
  AND p.po_date IS NOT NULL AND receiving_date IS NOT NULL
GROUP BY vendor_number, po_number
