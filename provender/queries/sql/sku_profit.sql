-- uses: exact_purchases, exact_sales
SELECT vendor_number, brand, p.cost IS NOT NULL AS bought,
       CASE WHEN bought THEN p.description ELSE s.description END AS wording,
       unit_price, coalesce(p.unpriced, 0) AS unpriced_lines,
       coalesce(p.units, 0) AS units_in, coalesce(p.cost, 0) AS spent,
       coalesce(s.units, 0) AS units_out, coalesce(s.revenue, 0) AS earned,
       coalesce(s.prices, 0) AS price_sum, coalesce(s.tax, 0) AS excise,
       CASE WHEN bought THEN earned - spent END AS profit,
       CASE WHEN earned > 0 THEN (profit * 1000000)::DOUBLE / (earned * 10000)::DOUBLE END
           AS margin,
       CASE WHEN units_in > 0
            THEN (units_out * 10000)::DOUBLE / (units_in * 10000)::DOUBLE END AS sell_through,
       coalesce(greatest(units_in - units_out, 0)::DOUBLE * unit_price, 0) AS unsold,
       CASE WHEN NOT bought THEN 'sales_only_no_2024_purchase'
            WHEN earned > 0 THEN 'matched_purchase_and_sales'
            ELSE 'purchase_only_no_sales' END AS row_type
FROM exact_purchases p FULL JOIN exact_sales s USING (vendor_number, brand)
