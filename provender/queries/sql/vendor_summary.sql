-- uses: described_sku_profit, freight_allocation, inventory_allocation
SELECT vendor_number, vendor_name, brand, description, unit_price AS purchase_price, actual_price,
       volume, units_in::DOUBLE AS total_purchase_quantity, spent::DOUBLE AS total_purchase_dollars,
       units_out::DOUBLE AS total_sales_quantity, earned::DOUBLE AS total_sales_dollars,
       price_sum::DOUBLE AS total_sales_price, excise::DOUBLE AS total_excise_tax,
       coalesce(f.freight_cost, 0) AS freight_cost, profit::DOUBLE AS gross_profit,
       margin AS profit_margin,
       CASE WHEN allocated_value > 0 THEN spent::DOUBLE / allocated_value END AS stock_turnover,
       sell_through AS sell_through_rate,
       CASE WHEN spent > 0 THEN earned::DOUBLE / spent::DOUBLE END AS sales_to_purchase_ratio,
       unsold AS unsold_inventory_value, unpriced_lines AS zero_price_rows_excluded,
       bought::INT AS cost_basis_available, row_type
FROM described_sku_profit
LEFT JOIN freight_allocation f USING (vendor_number, brand)
LEFT JOIN inventory_allocation USING (vendor_number, brand)
