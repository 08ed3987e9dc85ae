-- How orders and deliveries go through the year. Reads: purchases.
-- A ratio is rounded to nine decimals first, so that floating-point noise cannot decide a half.

-- name: lead_time_variance_ranking
-- The 15 vendors, of those with five orders or more, whose first receipts are least predictable.
WITH deliveries AS (
    FROM purchases
    |> WHERE po_date IS NOT NULL AND receiving_date IS NOT NULL
    |> AGGREGATE min(po_date) AS ordered, min(receiving_date) AS received
       GROUP BY vendor_number, po_number, vendor_name
    |> AGGREGATE min(vendor_name) AS vendor_name, datediff(min(received), min(ordered)) AS waited
       GROUP BY vendor_number, po_number
    |> WHERE waited >= 0
), usual_names AS (
    FROM deliveries
    |> AGGREGATE count(*) AS uses GROUP BY vendor_number, vendor_name
    |> AGGREGATE min_by(vendor_name, (-uses, vendor_name IS NULL, vendor_name)) AS vendor_name
       GROUP BY vendor_number
)
FROM deliveries
|> AGGREGATE count(po_number) AS total_pos,
             round(round(avg(waited), 9), 1) AS avg_lead_days,
             min(waited) AS min_lead_days,
             max(waited) AS max_lead_days,
             round(round(var_pop(waited), 9), 2) AS lead_time_variance,
             100 * count_if(waited <= 14) / count(*) AS punctual
   GROUP BY vendor_number
|> WHERE total_pos >= 5
|> LEFT JOIN usual_names USING (vendor_number)
|> ORDER BY lead_time_variance DESC, vendor_number NULLS LAST
|> LIMIT 15
|> SELECT vendor_number, vendor_name, total_pos, avg_lead_days, min_lead_days, max_lead_days,
          lead_time_variance, round(punctual, 1) AS otif_rate_pct,
          CASE WHEN punctual >= 95 THEN 'TIER_1_RELIABLE'
               WHEN punctual >= 80 THEN 'TIER_2_ACCEPTABLE'
               ELSE 'TIER_3_AT_RISK' END AS reliability_tier,
          rank() OVER (ORDER BY lead_time_variance DESC) AS variance_rank;

-- name: monthly_purchase_trend
-- Spend per month of ordering, against the last month that had any.
FROM purchases
|> WHERE purchase_price > 0 AND po_date IS NOT NULL
|> AGGREGATE sum(dollars) AS booked GROUP BY trunc(po_date, 'month') AS m, vendor_number, po_number
|> AGGREGATE round(zeroifnull(sum(booked)), 2) AS spend,
             count(DISTINCT vendor_number) AS active_vendors,
             count(DISTINCT po_number) AS total_pos
   GROUP BY m
|> EXTEND lag(spend) OVER (ORDER BY m) AS earlier
|> SELECT date_format(m, 'yyyy-MM') AS year_month, spend AS monthly_purchase_dollars,
          active_vendors, total_pos, earlier AS prev_month_dollars,
          round(try_divide(double(10000 * (spend - earlier)), double(100 * earlier)), 1)
              AS mom_change_pct
|> ORDER BY year_month;

-- name: negative_lead_lines
-- The 20 lines that claim to have been received longest before they were ordered.
FROM purchases
|> WHERE receiving_date < po_date
|> SELECT row_no, vendor_number, vendor_name, po_number, po_date, receiving_date,
          datediff(receiving_date, po_date) AS lead_time_days
|> ORDER BY lead_time_days, row_no
|> LIMIT 20;
