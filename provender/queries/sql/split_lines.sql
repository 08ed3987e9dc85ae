-- Each landed line once, with its raw fields if it is well formed.
SELECT *,
       CASE WHEN line_text <> ''
             AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
            THEN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) END AS fields
FROM (SELECT *, count(*) AS deliveries FROM landed_csv_lines GROUP BY ALL)
