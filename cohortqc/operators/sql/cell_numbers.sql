-- Every cell text in the tables that is a finite number, with its value.
SELECT cell, try_cast(cell AS DOUBLE) AS number
FROM (
    SELECT unnest([age, iq]) AS cell FROM samples
    UNION SELECT unnest([age, iq, het_count]) FROM published_rows
    UNION SELECT cell FROM counts_cells
)
WHERE regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
  AND isfinite(try_cast(cell AS DOUBLE))
