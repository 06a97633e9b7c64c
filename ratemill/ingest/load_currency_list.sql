WITH records AS (
    SELECT line_id, regexp_replace(line_text, '\r$', '') || ',' AS record FROM currency_csv_lines
),
split AS (
    SELECT
        line_id,
        [
            nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(record, '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS fields
    FROM records
    WHERE regexp_full_match(record, '(?:(?:"(?:[^"]|"")*"|[^",]*),){5}')
),
flags (spelling, is_major) AS (
    VALUES ('', NULL),
        ('true', true), ('t', true), ('yes', true), ('y', true), ('1', true),
        ('false', false), ('f', false), ('no', false), ('n', false), ('0', false)
)
SELECT
    line_id, fields[1] AS currency_code, fields[2] AS currency_name, fields[3] AS region, fields[4] AS currency_symbol,
    is_major
FROM split JOIN flags ON spelling = lower(trim(ifnull(fields[5], ''), ' '))
