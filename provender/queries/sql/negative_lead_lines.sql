SELECT row_no, vendor_number, vendor_name, po_number, po_date, receiving_date,
       (receiving_date - po_date)::INT AS lead_time_days
FROM purchases
WHERE receiving_date < po_date
ORDER BY lead_time_days, row_no
LIMIT 20
