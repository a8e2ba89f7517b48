-- One row per published row and measure that has a number.
SELECT * FROM (
    SELECT *, unnest(['Age', 'IQ', 'Het_Count']) AS measure, unnest([age, iq, het_count]) AS value
    FROM coerce_numeric
) WHERE value IS NOT NULL
