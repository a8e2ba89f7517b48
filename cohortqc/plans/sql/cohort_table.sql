SELECT CASE WHEN sample_id NOT IN (FROM missing_markers) THEN sample_id END AS sample_id,
    a.number AS age, CASE WHEN ancestry NOT IN (FROM missing_markers) THEN ancestry END AS ancestry,
    i.number AS iq, cohort, het_count, row_no
FROM matched_rows m LEFT JOIN filter_gvcfs USING (cohort, file_name)
LEFT JOIN cell_numbers a ON a.cell = m.age
LEFT JOIN cell_numbers i ON i.cell = m.iq
