WITH sums AS (
    SELECT cohort, count(*) AS n_files,
        coalesce(sum(COLUMNS(['n_records', 'after_gt_het', 'after_dp', 'after_gq'])), 0)::BIGINT,
        count(*) FILTER (het_count = 0) AS zero_files
    FROM filter_funnel GROUP BY ROLLUP (cohort)
)
SELECT * EXCLUDE (zero_files), after_gt_het / nullif(n_records, 0) AS gt_rate,
    after_dp / nullif(after_gt_het, 0) AS dp_rate, after_gq / nullif(after_dp, 0) AS gq_rate, zero_files
FROM sums
