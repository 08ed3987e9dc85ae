-- uses: reconcile_totals, summary_profile, vendor_name_map, cleaned_prices
-- uses: po_lead_times, vendor_lead_time, vendor_otif, average_inventory
SELECT (SELECT raw_total FROM reconcile_totals WHERE measure = 'purchases')
           AS raw_purchase_total_filtered_purchaseprice_gt_0,
       (SELECT reconstructed_total FROM reconcile_totals WHERE measure = 'purchases')
           AS reconstructed_purchase_total_cost_basis_rows,
       (SELECT raw_total FROM reconcile_totals WHERE measure = 'sales') AS raw_sales_total,
       (SELECT reconstructed_total FROM reconcile_totals WHERE measure = 'sales')
           AS reconstructed_sales_total_all_rows,
       (SELECT totals_match FROM reconcile_totals WHERE measure = 'purchases')
           AS purchase_total_matches,
       (SELECT totals_match FROM reconcile_totals WHERE measure = 'sales') AS sales_total_matches,
       (SELECT raw_total FROM reconcile_totals WHERE measure = 'freight') AS raw_freight_total,
       (SELECT reconstructed_total FROM reconcile_totals WHERE measure = 'freight')
           AS reconstructed_freight_total,
       (SELECT totals_match FROM reconcile_totals WHERE measure = 'freight')
           AS freight_total_matches,
       final_row_count, vendor_brand_duplicate_rows_in_final, matched_rows, purchase_only_rows,
       sales_only_rows,
       (SELECT count(*) FROM vendor_name_map) AS canonical_vendor_count,
       (SELECT count(*) FROM vendor_name_map WHERE name_count > 1) AS vendor_name_variants_detected,
       (SELECT count(*) FROM cleaned_prices WHERE volume IS NULL)
           AS unknown_volume_rows_in_purchase_prices,
       (SELECT count(*) FROM purchases WHERE coalesce(purchase_price, 0) = 0)
           AS zero_purchaseprice_rows_excluded,
       (SELECT count(*) FROM po_lead_times WHERE NOT is_valid) AS negative_lead_time_rows_detected,
       (SELECT count(*) FROM vendor_lead_time) AS lead_time_vendor_count,
       (SELECT count(*) FROM vendor_otif) AS otif_vendor_count,
       EXISTS (SELECT brand FROM purchase_prices GROUP BY brand HAVING count(*) > 1)
           AS audit_claim_brand_fanout_confirmed_in_delivered_data,
       (SELECT count(*) FROM average_inventory WHERE NOT has_cost_basis)
           AS unmatched_inventory_brand_rows,
       positive_profitmargin_rows_dashboard_scope, null_profitmargin_rows,
       negative_or_zero_profitmargin_rows,
       (SELECT count(DISTINCT vendor_reliability_tier) FROM vendor_otif) AS otif_unique_tier_count,
       sellthrough_gt_2_rows, max_sellthrough_rate, profitmargin_abs_gt_100_rows, min_profit_margin
FROM summary_profile
