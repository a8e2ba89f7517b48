SELECT cohort, file_name, count(*) AS line_count, count(r.passes) AS n_records,
    count(*) FILTER (no_call) AS gt_missing,
    count(*) FILTER (is_het) AS after_gt_het,
    count(*) FILTER (is_het AND depth > 20) AS after_dp,
    count(*) FILTER (passes) AS after_gq,
    count(*) FILTER (passes) AS het_count
FROM gvcf_lines LEFT JOIN decoded_records r USING (cohort, file_name, line_no)
GROUP BY ALL
