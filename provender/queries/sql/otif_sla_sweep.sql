-- uses: po_lead_times
WITH limits AS (SELECT unnest(range(7, 15))::INT AS sla_days),
vendors AS (
    SELECT sla_days, count(*) AS orders, count(*) FILTER (lead_days <= sla_days) AS punctual,
           CASE WHEN 100 * punctual >= 95 * orders THEN 1
                WHEN 100 * punctual >= 80 * orders THEN 2 ELSE 3 END AS tier
    FROM (SELECT *, unnest(range(7, 15)) AS sla_days FROM po_lead_times WHERE is_valid)
    GROUP BY sla_days, vendor_number
)
SELECT limits.sla_days, coalesce(sum(orders), 0)::BIGINT AS total_pos,
       coalesce(sum(punctual), 0)::BIGINT AS on_time_pos,
       count(*) FILTER (tier = 1) AS tier_1_vendors, count(*) FILTER (tier = 2) AS tier_2_vendors,
       count(*) FILTER (tier = 3) AS tier_3_vendors, count(DISTINCT tier)::INT AS tiers_used
FROM limits LEFT JOIN vendors USING (sla_days)
GROUP BY limits.sla_days
