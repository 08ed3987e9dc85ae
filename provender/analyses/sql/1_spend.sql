-- How much of the spend rests on a few vendors. Reads: purchases.
-- Spend is what was paid at a positive price. The windows here hold one row per vendor.

-- name: spend_concentration
-- The ten largest vendors and any that tie with them, each under the name with most of its spend.
WITH vendors AS (
    FROM purchases
    |> WHERE purchase_price > 0
    |> AGGREGATE round(zeroifnull(sum(dollars)), 2) AS booked GROUP BY vendor_number, vendor_name
    |> AGGREGATE sum(booked) AS spend,
                 min_by(vendor_name, (-booked, vendor_name IS NULL, vendor_name)) AS vendor_name
       GROUP BY vendor_number
)
FROM vendors
|> EXTEND rank() OVER (ORDER BY spend DESC) AS spend_rank,
          sum(spend) OVER (ORDER BY spend DESC, vendor_number NULLS LAST) AS so_far,
          sum(spend) OVER () AS everything
|> WHERE spend_rank <= 10 AND vendor_number IS NOT NULL
|> SELECT spend_rank, vendor_number, vendor_name, spend AS total_purchase_dollars,
          round(try_divide(double(10000 * spend), double(100 * everything)), 2) AS share_pct,
          round(try_divide(double(10000 * so_far), double(100 * everything)), 2)
              AS cumulative_share_pct
|> ORDER BY spend_rank, vendor_number;

-- name: abc_tiers
-- A vendor's class follows from the share that it and all larger vendors hold.
FROM purchases
|> WHERE purchase_price > 0
|> AGGREGATE zeroifnull(sum(dollars)) AS booked GROUP BY vendor_number, vendor_name
|> AGGREGATE sum(round(booked, 2)) AS spend, sum(booked) AS unrounded GROUP BY vendor_number
|> EXTEND sum(spend) OVER (ORDER BY spend DESC, vendor_number NULLS LAST) AS so_far,
          sum(spend) OVER () AS everything,
          sum(unrounded) OVER () AS all_dollars
|> EXTEND round(try_divide(double(10000 * so_far), double(100 * everything)), 2) AS reached
|> EXTEND if(reached <= 80, 'A — Critical', if(reached <= 95, 'B — Important', 'C — Tail'))
              AS abc_tier
|> AGGREGATE count(*) AS vendor_count, sum(spend) AS tier_spend,
             round(try_divide(double(1000000 * sum(spend)), double(10000 * max(all_dollars))), 1)
                 AS tier_share_pct
   GROUP BY abc_tier
|> ORDER BY tier_spend DESC, abc_tier;
