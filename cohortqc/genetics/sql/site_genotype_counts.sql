WITH own AS (
    SELECT cohort, file_name, chrom, pos, coalesce(gt, '') AS gt FROM decoded_records WHERE is_variant
    QUALIFY row_number() OVER (PARTITION BY cohort, file_name, chrom, pos ORDER BY line_no DESC) = 1
), covered AS (
    SELECT cohort, file_name, s.chrom, s.pos
    FROM (SELECT DISTINCT chrom, pos FROM own) s JOIN decoded_records b
      ON b.chrom = s.chrom AND s.pos BETWEEN b.pos AND b.block_end AND b.gt IN ('0/0', '0|0')
    EXCEPT SELECT cohort, file_name, chrom, pos FROM own
), counted AS (
    SELECT chrom, pos, count(*) FILTER (gt IN ('0/0', '0|0')) AS n_hom_ref,
        count(*) FILTER (gt IN ('0/1', '1/0', '0|1', '1|0')) AS n_het,
        count(*) FILTER (gt IN ('1/1', '1|1')) AS n_hom_alt, count(*) AS n_files
    FROM (SELECT * FROM own UNION ALL SELECT *, '0/0' FROM covered) GROUP BY ALL
)
SELECT * EXCLUDE (n_files, n), n_files - n AS n_other,
    (n_het + 2 * n_hom_alt) / nullif(2 * n, 0) AS alt_freq,
    n_het / nullif(2 * n * alt_freq * (1 - alt_freq), 0) AS het_excess
FROM (SELECT *, n_hom_ref + n_het + n_hom_alt AS n FROM counted)
