-- uses: spend_ladder
SELECT spend_rank, vendor_number, vendor_name, spend::DOUBLE AS total_purchase_dollars,
       round((100 * spend / all_spend)::DECIMAL(38, 9), 2)::DOUBLE AS share_pct,
       cumulative_share_pct
FROM spend_ladder
WHERE spend_rank <= 10 AND vendor_number IS NOT NULL
