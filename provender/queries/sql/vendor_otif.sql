-- uses: po_lead_times, vendor_name_map
SELECT vendor_number, vendor_name, count(*) AS total_pos,
       count(*) FILTER (lead_days <= 14) AS on_time_pos,
       100 * on_time_pos / total_pos AS otif_rate_pct,
       CASE WHEN 100 * on_time_pos >= 95 * total_pos THEN 'TIER_1_RELIABLE'
            WHEN 100 * on_time_pos >= 80 * total_pos THEN 'TIER_2_ACCEPTABLE'
            ELSE 'TIER_3_AT_RISK' END AS vendor_reliability_tier
FROM po_lead_times LEFT JOIN vendor_name_map USING (vendor_number)
WHERE is_valid
GROUP BY vendor_number, vendor_name
