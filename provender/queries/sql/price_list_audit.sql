-- uses: cleaned_prices
SELECT count(*) - count(volume) AS unknown_volume_rows_in_purchase_prices,
       count(*) > count(DISTINCT [brand]) AS audit_claim_brand_fanout_confirmed_in_delivered_data
FROM cleaned_prices
