-- uses: exact_purchases, freight_by_vendor
SELECT vendor_number, brand, cost::DOUBLE AS total_purchase_dollars,
       (sum(cost) OVER (PARTITION BY vendor_number))::DOUBLE AS vendor_purchase_dollars,
       coalesce(f.freight_cost, 0) AS vendor_freight,
       CASE WHEN vendor_purchase_dollars > 0
            THEN vendor_freight * total_purchase_dollars / vendor_purchase_dollars
            ELSE 0 END AS freight_cost
FROM exact_purchases LEFT JOIN freight_by_vendor f USING (vendor_number)
