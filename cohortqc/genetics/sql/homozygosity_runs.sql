WITH sites AS (
    SELECT cohort, file_name, chrom, pos,
        bool_or(regexp_extract(gt, '^[0-9]+')::BIGINT <> regexp_extract(gt, '[0-9]+$')::BIGINT) AS differs
    FROM decoded_records
    WHERE is_variant AND depth > 20 AND quality >= 30
      AND regexp_full_match(gt, '[0-9]{1,12}[|/][0-9]{1,12}')
    GROUP BY ALL
), numbered AS (
    SELECT *, sum(differs::INT) OVER (PARTITION BY cohort, file_name, chrom ORDER BY pos) AS run FROM sites
)
SELECT cohort, file_name, chrom, min(pos) AS start_pos, max(pos) AS end_pos, count(*) AS n_sites
FROM numbered WHERE NOT differs GROUP BY cohort, file_name, chrom, run HAVING n_sites >= 8
