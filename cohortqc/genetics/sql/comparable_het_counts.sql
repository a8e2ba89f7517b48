SELECT cohort, file_name, het_count, coalesce(on_target, 0) AS on_target
FROM filter_funnel LEFT JOIN (
    SELECT cohort, file_name, count(*) AS on_target
    FROM decoded_records JOIN shared_regions USING (chrom)
    WHERE passes AND pos BETWEEN start_pos AND end_pos GROUP BY ALL
) USING (cohort, file_name)
