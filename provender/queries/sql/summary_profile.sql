-- uses: sku_profit
SELECT count(*) AS final_row_count,
       count(*) - count(DISTINCT (vendor_number, brand)) AS vendor_brand_duplicate_rows_in_final,
       count(*) FILTER (bought AND earned > 0) AS matched_rows,
       count(*) FILTER (bought AND earned <= 0) AS purchase_only_rows,
       count(*) FILTER (NOT bought) AS sales_only_rows,
       count(*) FILTER (margin > 0) AS positive_profitmargin_rows_dashboard_scope,
       count(*) - count(margin) AS null_profitmargin_rows,
       count(*) FILTER (margin <= 0) AS negative_or_zero_profitmargin_rows,
       count(*) FILTER (sell_through > 2) AS sellthrough_gt_2_rows,
       CASE WHEN count(*) = 0 THEN 0
            ELSE round(max(sell_through)::DECIMAL(38, 9), 4)::DOUBLE END AS max_sellthrough_rate,
       count(*) FILTER (abs(margin) > 100) AS profitmargin_abs_gt_100_rows,
       coalesce(round(min(margin)::DECIMAL(38, 9), 2)::DOUBLE, 0) AS min_profit_margin
FROM sku_profit
