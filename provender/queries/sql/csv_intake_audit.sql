-- uses: split_lines
WITH judged AS (
    SELECT l.*, len(h.fields)::INT AS width,
           CASE WHEN l.line_no = 1 THEN 'header'
                WHEN coalesce(l.line_text, '') = '' THEN 'blank'
                WHEN len(l.fields) = width THEN 'accepted'
                ELSE 'rejected' END AS verdict
    FROM split_lines l LEFT JOIN split_lines h ON h.file_id = l.file_id AND h.line_no = 1
)
SELECT file_id, min(source_name) AS source_name, min(width) AS header_fields,
       count(*) FILTER (verdict = 'accepted') AS accepted_lines,
       count(*) FILTER (verdict = 'rejected') AS rejected_lines,
       count(*) FILTER (verdict = 'blank') AS blank_lines,
       (sum(deliveries) - count(*))::BIGINT AS redelivered_rows
FROM judged
GROUP BY file_id
