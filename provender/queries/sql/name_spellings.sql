-- uses: vendor_mentions
SELECT vendor_number,
       regexp_replace(vendor_name, '^[\s\v\pZ\x85]+|[\s\v\pZ\x85]+$', '', 'g') AS spelling,
       count(*) AS name_rows
FROM vendor_mentions
WHERE vendor_name IS NOT NULL
GROUP BY ALL
