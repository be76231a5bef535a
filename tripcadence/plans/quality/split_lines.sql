-- The well-formed export lines as lists of unquoted fields; `is_header` marks a file's first line.
SELECT row_seq, file_name, csv_line, row_seq = min(row_seq) OVER (PARTITION BY file_name) AS is_header,
       [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields,
       [if(field IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA',
                     '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'), NULL, field)
        FOR field IN fields] AS cells
FROM export_lines
QUALIFY regexp_full_match(csv_line || ',', '(("([^"]|"")*"|[^",]*),)+')
