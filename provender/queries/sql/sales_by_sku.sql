-- uses: exact_sales
SELECT vendor_number, brand, description, units::DOUBLE AS total_sales_quantity,
       revenue::DOUBLE AS total_sales_dollars, prices::DOUBLE AS total_sales_price,
       tax::DOUBLE AS total_excise_tax
FROM exact_sales
