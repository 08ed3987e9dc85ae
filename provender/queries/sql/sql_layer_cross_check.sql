-- uses: exact_purchases, po_lead_times
WITH spend AS (
    SELECT vendor_number, coalesce(sum(dollars) FILTER (purchase_price > 0), 0) AS positive,
           (SELECT coalesce(sum(cost), 0) FROM exact_purchases e
            WHERE e.vendor_number = p.vendor_number) AS costed
    FROM purchases p WHERE vendor_number IS NOT NULL GROUP BY vendor_number
)
SELECT vendor_number, costed::DOUBLE AS rebuild_spend, positive::DOUBLE AS sql_spend,
       abs(costed - positive) < 0.01 AS spend_matches,
       count(*) FILTER (lead_days >= 0) AS rebuild_pos,
       avg(lead_days) FILTER (lead_days >= 0) AS rebuild_avg_lead,
       count(*) FILTER (lead_days BETWEEN 0 AND 14) AS rebuild_on_time_pos,
       count(*) FILTER (first_lead_days >= 0) AS sql_pos,
       avg(first_lead_days) FILTER (first_lead_days >= 0) AS sql_avg_lead,
       count(*) FILTER (first_lead_days BETWEEN 0 AND 14) AS sql_on_time_pos
FROM spend LEFT JOIN po_lead_times USING (vendor_number)
GROUP BY vendor_number, costed, positive
