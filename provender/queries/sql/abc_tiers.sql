-- uses: spend_ladder
SELECT CASE WHEN cumulative_share_pct <= 80 THEN 'A — Critical'
            WHEN cumulative_share_pct <= 95 THEN 'B — Important'
            ELSE 'C — Tail' END AS abc_tier,
       count(*) AS vendor_count, sum(spend)::DOUBLE AS tier_spend,
       round((100 * sum(spend) / max(all_dollars))::DECIMAL(38, 9), 1)::DOUBLE AS tier_share_pct
FROM spend_ladder
GROUP BY abc_tier
