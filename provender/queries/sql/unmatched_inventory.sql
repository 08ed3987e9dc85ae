-- uses: average_inventory
SELECT * EXCLUDE (has_cost_basis) FROM average_inventory WHERE NOT has_cost_basis
