WITH split AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY cohort, uploaded_at) AS is_heading,
        list_transform(string_split(line, chr(9)), lambda c:
            CASE WHEN c LIKE '"%"' THEN replace(c[2:-2], '""', '"') ELSE c END) AS cells
    FROM sheet_uploads WHERE starts_with(cohort, 'Cohort_')
), layouts AS (
    SELECT cohort, uploaded_at, list_transform(['SampleID', 'Age', 'Ancestry', 'IQ'], lambda name:
        list_max(list_filter(range(1, len(cells) + 1), lambda i: cells[i] = name))) AS place
    FROM split WHERE is_heading
)
SELECT cohort, uploaded_at, line_no, cells[place[1]] AS sample_id, cells[place[2]] AS age,
    cells[place[3]] AS ancestry, cells[place[4]] AS iq
FROM split JOIN layouts USING (cohort, uploaded_at)
WHERE NOT is_heading AND line <> '' AND place[1] IS NOT NULL
