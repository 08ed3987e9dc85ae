-- uses: name_spellings
SELECT vendor_number, nullif(spelling, '') AS vendor_name, name_rows,
       count(*) OVER (PARTITION BY vendor_number) AS name_count
FROM name_spellings
QUALIFY row_number() OVER (PARTITION BY vendor_number ORDER BY name_rows DESC, spelling) = 1
