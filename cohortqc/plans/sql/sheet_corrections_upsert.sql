WITH stacked AS (
    SELECT cohort, sample_id, age, ancestry, iq, false AS uploaded, NULL AS uploaded_at, row_no AS no
    FROM samples
    UNION ALL SELECT cohort, sample_id, age, ancestry, iq, true, uploaded_at, line_no
    FROM sample_sheet_scan
), ordered AS (
    SELECT *, row_number() OVER (ORDER BY uploaded, uploaded_at, no) AS turn FROM stacked
    WHERE starts_with(cohort, 'Cohort_') AND sample_id NOT IN (FROM missing_markers)
), latest AS (
    SELECT cohort, sample_id, bool_and(uploaded) AS is_new,
        [max_by(age, turn), max_by(ancestry, turn), max_by(iq, turn),
         max_by(age, turn) FILTER (NOT uploaded), max_by(ancestry, turn) FILTER (NOT uploaded),
         max_by(iq, turn) FILTER (NOT uploaded)] AS cells
    FROM ordered GROUP BY ALL
), cleaned AS (
    SELECT *, list_transform(cells, lambda c: CASE WHEN NOT list_contains(markers, c) THEN c END) AS v
    FROM (SELECT *, (SELECT list(marker) FROM missing_markers) AS markers FROM latest)
)
SELECT cohort, sample_id, v[1] AS age, v[2] AS ancestry, v[3] AS iq,
    CASE WHEN is_new THEN 'inserted' WHEN v[1:3] IS NOT DISTINCT FROM v[4:6] THEN 'unchanged'
        ELSE 'updated' END AS action
FROM cleaned
