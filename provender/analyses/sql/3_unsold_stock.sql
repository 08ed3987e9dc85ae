-- Where capital is tied up in stock that was bought but not sold. Reads: vendor_summary.
-- A ratio is rounded to nine decimals first, so that floating-point noise cannot decide a half.

-- name: unsold_by_vendor
-- The ten vendor names with most unsold value, and their shares of all of it.
WITH names AS (
    FROM vendor_summary
    |> WHERE cost_basis_available = 1
    |> AGGREGATE round(round(sum(unsold_inventory_value::DECIMAL(38, 12)), 9), 2) AS unsold_value,
                 count(*) AS sku_count
       GROUP BY vendor_name
)
FROM names
|> ORDER BY unsold_value DESC, vendor_name NULLS LAST
|> LIMIT 10
|> EXTEND sum(unsold_value) OVER (ORDER BY unsold_value DESC, vendor_name NULLS LAST) AS so_far,
          (SELECT double(100 * sum(unsold_value)) FROM names) AS all_cents
|> SELECT vendor_name, unsold_value, sku_count,
          round(try_divide(double(10000 * unsold_value), all_cents), 2) AS share_of_total_pct,
          round(try_divide(double(10000 * so_far), all_cents), 2) AS cumulative_share_pct,
          rank() OVER (ORDER BY unsold_value DESC) AS unsold_rank;

-- name: unsold_skus
-- The 15 largest unsold positions, labelled by how much of them did sell.
FROM vendor_summary
|> WHERE unsold_inventory_value > 0
|> EXTEND round(unsold_inventory_value, 8) AS unsold, sell_through_rate AS rate
|> ORDER BY unsold DESC, vendor_number, brand
|> LIMIT 15
|> SELECT vendor_number, brand, vendor_name, description,
          round(total_purchase_dollars, 2) AS total_purchased,
          round(total_sales_dollars, 2) AS total_sold,
          round(unsold, 2) AS unsold_value,
          round(round(100 * rate, 9), 1) AS sell_through_pct,
          CASE WHEN rate < 0.80 THEN 'Critical — <80% sold'
               WHEN rate < 0.90 THEN 'At risk — 80–90% sold'
               WHEN rate < 0.95 THEN 'Monitor — 90–95% sold'
               ELSE 'Healthy — >95% sold' END AS sell_through_status,
          rank() OVER (ORDER BY unsold DESC) AS unsold_rank;

-- name: low_sell_through_vendors
-- The vendor names with over a fifth of their material products' purchases unsold.
FROM vendor_summary
|> WHERE total_purchase_dollars > 1000
|> AGGREGATE count(*) AS sku_count, sum(total_purchase_dollars) AS bought,
             sum(unsold_inventory_value::DECIMAL(38, 12)) AS left_over
   GROUP BY vendor_name
|> SELECT vendor_name, sku_count, round(bought, 2) AS total_procured,
          round(round(left_over, 9), 2) AS total_unsold,
          round(round(100 * double(left_over) / double(bought), 9), 1) AS unsold_ratio_pct
|> WHERE unsold_ratio_pct > 20
|> ORDER BY unsold_ratio_pct DESC, vendor_name NULLS LAST;
