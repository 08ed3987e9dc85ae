WITH lines AS (
    SELECT vendor_number, po_number, count(*) AS n, coalesce(sum(quantity), 0) AS units,
           coalesce(sum(dollars), 0) AS amount
    FROM purchases GROUP BY ALL
), bills AS (
    SELECT vendor_number, po_number, count(*) AS n, coalesce(sum(quantity), 0) AS units,
           coalesce(sum(dollars), 0) AS amount
    FROM vendor_invoice GROUP BY ALL
)
SELECT vendor_number, po_number, coalesce(l.n, 0) AS line_rows,
       coalesce(l.units, 0)::DOUBLE AS line_quantity, coalesce(l.amount, 0)::DOUBLE AS line_dollars,
       coalesce(b.n, 0) AS invoice_rows, coalesce(b.units, 0)::DOUBLE AS invoice_quantity,
       coalesce(b.amount, 0)::DOUBLE AS invoice_dollars,
       CASE WHEN b.n IS NULL THEN 'not_invoiced'
            WHEN l.n IS NULL THEN 'no_lines'
            WHEN l.units <> b.units THEN 'quantity_differs'
            WHEN abs(l.amount - b.amount) >= 0.01 THEN 'amount_differs'
            ELSE 'matched' END AS match_status
FROM lines l FULL JOIN bills b USING (vendor_number, po_number)
WHERE vendor_number IS NOT NULL AND po_number IS NOT NULL
