WITH ids AS (
    SELECT 'purchases' AS source_name, store, brand, inventory_id FROM purchases
    UNION ALL SELECT 'store_sales', store, brand, inventory_id FROM store_sales
    UNION ALL SELECT 'begin_inventory', store, brand, inventory_id FROM begin_inventory
    UNION ALL SELECT 'end_inventory', store, brand, inventory_id FROM end_inventory
), judged AS (
    SELECT *, regexp_full_match(inventory_id, '[0-9]+_[^_]+_[0-9]+') AS formed,
           coalesce(starts_with(inventory_id, store || '_')
               AND ends_with(inventory_id, '_' || brand),
                    false) AS agrees
    FROM ids
)
SELECT source_name, store, count(*) FILTER (formed AND agrees) AS valid_rows,
       count(*) FILTER (formed IS NULL) AS missing_rows,
       count(*) FILTER (NOT formed) AS malformed_rows,
       count(*) FILTER (formed AND NOT agrees) AS mismatched_rows
FROM judged
GROUP BY source_name, store
