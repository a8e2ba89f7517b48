SELECT nullif(sample_id, '') AS sample_id, nullif(age, '') AS age, nullif(ancestry, '') AS ancestry,
    nullif(iq, '') AS iq, cohort, gz_file, line_count::VARCHAR AS line_count, note
FROM sample_manifest
