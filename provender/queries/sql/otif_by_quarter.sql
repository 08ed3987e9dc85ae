-- uses: po_lead_times
WITH quarters AS (
    SELECT vendor_number, date_trunc('quarter', po_date)::DATE AS quarter_start,
           count(*) AS total_pos, avg(lead_days) AS avg_lead_days,
           count(*) FILTER (lead_days <= 14) AS punctual,
           100 * punctual / total_pos AS otif_rate_pct,
           CASE WHEN 100 * punctual >= 95 * total_pos THEN 'TIER_1_RELIABLE'
                WHEN 100 * punctual >= 80 * total_pos THEN 'TIER_2_ACCEPTABLE'
                ELSE 'TIER_3_AT_RISK' END AS reliability_tier
    FROM po_lead_times WHERE is_valid GROUP BY vendor_number, quarter_start
)
SELECT * EXCLUDE (punctual),
       lag(reliability_tier) OVER (PARTITION BY vendor_number ORDER BY quarter_start)
           AS previous_tier,
       CASE sign(reliability_tier[6]::INT - previous_tier[6]::INT)
            WHEN -1 THEN 'better' WHEN 0 THEN 'same' WHEN 1 THEN 'worse' ELSE 'first' END
                AS tier_move
FROM quarters
