-- uses: exact_purchases, average_inventory
SELECT vendor_number, brand,
       coalesce(cost::DOUBLE / nullif(sum(cost) OVER (PARTITION BY brand), 0), 0)
           AS inventory_share,
       avg_inventory_value * inventory_share AS allocated_value
FROM exact_purchases JOIN average_inventory USING (brand)
