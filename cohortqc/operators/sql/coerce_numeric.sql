SELECT source_file, sample_id, a.number AS age, ancestry, i.number AS iq, cohort, h.number AS het_count
FROM published_rows p
LEFT JOIN cell_numbers a ON a.cell = p.age
LEFT JOIN cell_numbers i ON i.cell = p.iq
LEFT JOIN cell_numbers h ON h.cell = p.het_count
