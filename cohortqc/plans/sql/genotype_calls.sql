SELECT cohort, file_name, line_no, chrom, pos, block_end, ref, alt, gt, dp, gq,
    CASE WHEN no_call THEN 'nocall' WHEN NOT is_het THEN 'gt' WHEN passes THEN 'pass'
        WHEN depth > 20 THEN 'gq' ELSE 'dp' END AS outcome
FROM decoded_records
