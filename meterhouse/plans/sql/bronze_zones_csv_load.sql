WITH split AS (
    SELECT line_no, [
        if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)
        FOR cell IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS cells
    FROM zone_csv_lines
    WHERE line_text <> ''
),
body AS (
    SELECT (SELECT arg_min(cells, line_no) FROM split) AS header,
           [if(cell IN (
               '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
               '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
           ), NULL, cell) FOR cell IN cells] AS present
    FROM split
    WHERE line_no > (SELECT min(line_no) FROM zone_csv_lines)
)
SELECT present[list_position(header, 'LocationID')]::INT AS LocationID,
       present[list_position(header, 'Borough')] AS Borough,
       present[list_position(header, 'Zone')] AS "Zone",
       present[list_position(header, 'service_zone')] AS service_zone
FROM body
