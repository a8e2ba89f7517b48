SELECT cohort, count(*) AS n_rows, count(DISTINCT t.sample_id) AS n_ids,
    count(*) FILTER (note = 'MISSING') AS n_missing, count(*) FILTER (note = 'NORMAL') AS n_normal,
    count(*) FILTER (note = 'MULTIPLE_MATCH') AS n_multiple,
    count(t.age) AS n_age, count(t.iq) AS n_iq, count(t.ancestry) AS n_ancestry,
    count(t.age + t.iq + length(t.ancestry)) FILTER (note = 'NORMAL') AS n_complete
FROM cohort_table t JOIN matched_rows USING (cohort, row_no)
GROUP BY cohort
