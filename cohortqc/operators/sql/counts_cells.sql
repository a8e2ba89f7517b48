-- Each non-empty data line of the counts files with its cell, possibly null, under every heading.
WITH split AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_heading,
        list_transform(string_split(line, chr(9)), lambda c:
            CASE WHEN c LIKE '"%"' THEN replace(c[2:-2], '""', '"') ELSE c END) AS cells
    FROM counts_lines
), headings AS (
    SELECT file_name, heading, max(place) AS place
    FROM (
        SELECT file_name, unnest(cells) AS heading, generate_subscripts(cells, 1) AS place
        FROM split WHERE is_heading
    )
    GROUP BY ALL
)
SELECT file_name, line_no, heading, cells[place] AS cell
FROM split JOIN headings USING (file_name) WHERE NOT is_heading AND line <> ''
