-- Which vendors and products earn money. Reads: vendor_summary.
-- A ratio is rounded to nine decimals first, so that floating-point noise cannot decide a half.

-- name: vendor_profit_ranking
-- The 15 vendor names with most gross profit on products that were bought and sold.
FROM vendor_summary
|> WHERE row_type = 'matched_purchase_and_sales'
|> AGGREGATE round(sum(total_sales_dollars), 2) AS total_sales,
             round(sum(total_purchase_dollars), 2) AS total_purchase,
             round(sum(gross_profit), 2) AS gross_profit
   GROUP BY vendor_name
|> ORDER BY gross_profit DESC, vendor_name NULLS LAST
|> LIMIT 15
|> EXTEND try_divide(double(10000 * gross_profit), double(100 * total_sales)) AS margin
|> EXTEND round(round(margin, 9), 2) AS margin_pct,
          rank() OVER (ORDER BY gross_profit DESC) AS gp_rank,
          CASE WHEN margin >= 30 THEN 'High margin (≥30%)'
               WHEN margin >= 20 THEN 'Healthy margin (20–30%)'
               WHEN margin >= 0 THEN 'Low margin (0–20%)'
               ELSE 'Negative margin' END AS margin_tier
|> DROP margin;

-- name: loss_making_skus
-- The ten worst margins among products with material sales. A margin of -100% or less comes from
-- stock bought ahead, not from pricing.
FROM vendor_summary
|> WHERE total_sales_dollars > 50000 AND profit_margin > -100 AND profit_margin < 0
|> ORDER BY profit_margin, vendor_number, brand
|> LIMIT 10
|> SELECT vendor_number, vendor_name, brand, description,
          round(total_sales_dollars, 2) AS annual_sales,
          round(total_purchase_dollars, 2) AS annual_cost,
          round(gross_profit, 2) AS gross_profit,
          round(round(profit_margin, 9), 2) AS margin_pct,
          rank() OVER (ORDER BY profit_margin) AS worst_margin_rank;

-- name: margin_quartiles
-- Four equally large groups of products by margin. Unlike NTILE, this sorts no large table in one
-- task: margins are counted within narrow bands, and each gives a quartile the part that it covers.
WITH margins AS (
    FROM vendor_summary
    |> WHERE profit_margin BETWEEN -100 AND 100
    |> AGGREGATE count(*) AS skus
       GROUP BY profit_margin AS margin, floor(profit_margin * 10) AS band
), bands AS (
    FROM margins
    |> AGGREGATE sum(skus) AS in_band GROUP BY band
    |> SELECT band, sum(in_band) OVER (ORDER BY band) - in_band AS below, sum(in_band) OVER () AS n
)
FROM margins JOIN bands USING (band)
|> EXTEND below + sum(skus) OVER (PARTITION BY band ORDER BY margin) AS up_to
|> SELECT margin, skus, up_to, n, explode(sequence(1, 4)) AS quartile
|> EXTEND least(up_to, quartile * (n DIV 4) + least(quartile, n % 4))
          - greatest(up_to - skus, (quartile - 1) * (n DIV 4) + least(quartile - 1, n % 4)) AS part
|> WHERE part > 0
|> AGGREGATE sum(part) AS sku_count,
             round(round(min(margin), 9), 1) AS min_margin_pct,
             round(round(sum(part * margin) / sum(part), 9), 1) AS avg_margin_pct,
             round(round(max(margin), 9), 1) AS max_margin_pct
   GROUP BY quartile
|> ORDER BY quartile;
