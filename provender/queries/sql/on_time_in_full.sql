-- uses: po_lead_times
WITH received AS (
    SELECT vendor_number, po_number, coalesce(sum(quantity), 0) AS line_quantity
    FROM (SELECT DISTINCT * EXCLUDE row_no FROM purchases) GROUP BY ALL
), billed AS (
    SELECT vendor_number, po_number, coalesce(sum(quantity), 0) AS invoice_quantity
    FROM (SELECT DISTINCT * EXCLUDE row_no FROM vendor_invoice) GROUP BY ALL
)
SELECT vendor_number, count(*) AS invoiced_pos, count(*) FILTER (lead_days <= 14) AS on_time_pos,
       count(*) FILTER (line_quantity >= invoice_quantity) AS in_full_pos,
       sum(greatest(invoice_quantity - line_quantity, 0)) AS short_units,
       100 * count(*) FILTER (lead_days <= 14 AND line_quantity >= invoice_quantity) / count(*)
           AS on_time_in_full_pct,
       CASE WHEN on_time_in_full_pct >= 95 THEN 'TIER_1_RELIABLE'
            WHEN on_time_in_full_pct >= 80 THEN 'TIER_2_ACCEPTABLE'
            ELSE 'TIER_3_AT_RISK' END AS reliability_tier
FROM po_lead_times
JOIN received USING (vendor_number, po_number)
JOIN billed USING (vendor_number, po_number)
WHERE is_valid
GROUP BY vendor_number
