-- uses: vendor_spend
SELECT *, (rank() OVER (ORDER BY spend DESC))::INT AS spend_rank,
       nullif(sum(spend) OVER (), 0) AS all_spend, nullif(sum(unrounded) OVER (), 0) AS all_dollars,
       sum(spend) OVER (ORDER BY spend DESC, vendor_number NULLS LAST) AS running,
       round((100 * running / all_spend)::DECIMAL(38, 9), 2)::DOUBLE AS cumulative_share_pct
FROM vendor_spend
