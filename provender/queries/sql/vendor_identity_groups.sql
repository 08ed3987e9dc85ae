-- uses: vendor_mentions
WITH RECURSIVE aliases AS (
    SELECT DISTINCT vendor_number,
           nullif(lower(trim(regexp_replace(vendor_name, '[\s\v\pZ\x85]+', ' ', 'g'))), '') AS name
    FROM vendor_mentions
), reach(vendor_number, reached) AS (
    SELECT vendor_number, vendor_number FROM aliases
    UNION
    SELECT reach.vendor_number, b.vendor_number
    FROM reach JOIN aliases a ON a.vendor_number = reached JOIN aliases b ON b.name = a.name
), spend AS (
    SELECT vendor_number, sum(dollars) AS dollars FROM purchases WHERE purchase_price > 0
    GROUP BY ALL
)
SELECT vendor_number, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       coalesce(sum(dollars) OVER (PARTITION BY group_id), 0)::DOUBLE AS group_spend
FROM (SELECT vendor_number, min(reached) AS group_id FROM reach GROUP BY vendor_number)
LEFT JOIN spend USING (vendor_number)
