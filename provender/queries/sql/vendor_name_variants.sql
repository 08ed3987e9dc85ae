-- uses: name_spellings
SELECT vendor_number,
       first(spelling) OVER (PARTITION BY vendor_number ORDER BY name_rows DESC, spelling)
           AS canonical_name,
       spelling, name_rows AS spelling_rows,
       100 * name_rows / sum(name_rows) OVER (PARTITION BY vendor_number) AS share_of_rows_pct
FROM name_spellings
QUALIFY spelling <> canonical_name
