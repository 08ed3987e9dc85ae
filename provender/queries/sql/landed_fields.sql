-- uses: split_lines
-- One row per accepted line and header name, with the field read as each type.
WITH cells AS (
    SELECT file_id, line_no, source_name, width, position,
           regexp_replace(content, '^[\s\v\pZ\x85]+|[\s\v\pZ\x85]+$', '', 'g') AS cell
    FROM (
        SELECT *, CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END AS content
        FROM (SELECT *, len(fields) AS width, unnest(fields) AS raw,
                     generate_subscripts(fields, 1) AS position FROM split_lines)
    )
), named AS (
    SELECT c.file_id, c.line_no, c.source_name, lower(replace(h.cell, '_', '')) AS name,
           arg_min(c.cell, position) AS content
    FROM cells c JOIN cells h USING (file_id, width, position)
    WHERE h.line_no = 1 AND c.line_no <> 1
    GROUP BY ALL
)
SELECT file_id, line_no, source_name, name,
       CASE WHEN content NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN content END AS words,
       CASE WHEN regexp_full_match(content, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN try_cast(content AS DECIMAL(38, 18)) END AS number,
       try_cast(round(number, 4) AS DECIMAL(18, 4)) AS amount,
       CASE WHEN number = floor(number) THEN try_cast(number AS BIGINT) END AS whole,
       CASE WHEN regexp_full_match(content, '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}')
            THEN try_strptime(content, ['%Y-%m-%d', '%m/%d/%Y'])::DATE END AS day
FROM named
