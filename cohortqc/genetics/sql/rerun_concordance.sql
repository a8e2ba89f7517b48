WITH named AS (
    SELECT cohort, file_name, string_split(line, chr(9))[10] AS header_sample
    FROM gvcf_lines WHERE starts_with(line, '#CHROM')
    QUALIFY row_number() OVER (PARTITION BY cohort, file_name ORDER BY line_no) = 1
), latest AS (
    FROM decoded_records WHERE is_variant
    QUALIFY row_number() OVER (PARTITION BY cohort, file_name, chrom, pos ORDER BY line_no DESC) = 1
), calls AS (
    SELECT cohort, file_name, header_sample, chrom, pos, is_het,
        list_sort(try_cast(regexp_split_to_array(gt, '[|/]') AS BIGINT[])) AS alleles
    FROM latest JOIN named USING (cohort, file_name)
    WHERE depth > 20 AND quality >= 30 AND regexp_full_match(gt, '[0-9]{1,12}[|/][0-9]{1,12}')
), compared AS (
    SELECT cohort, a.file_name AS file_a, b.file_name AS file_b, count(*) AS n_compared,
        count(*) FILTER (a.alleles = b.alleles) AS n_agree,
        count(*) FILTER (a.is_het AND b.is_het) AS het_both
    FROM calls a JOIN calls b USING (cohort, header_sample, chrom, pos) GROUP BY ALL
), counted AS (
    SELECT cohort, file_name, header_sample, count(*) FILTER (is_het) AS n_het
    FROM named LEFT JOIN calls USING (cohort, file_name, header_sample)
    WHERE header_sample NOT IN (FROM missing_markers) GROUP BY ALL
)
SELECT a.cohort, a.file_name AS file_a, b.file_name AS file_b, a.header_sample,
    coalesce(n_compared, 0) AS n_compared, coalesce(n_agree, 0) AS n_agree,
    n_agree / n_compared AS concordance, a.n_het AS het_a, b.n_het AS het_b,
    coalesce(het_both, 0) AS het_both
FROM counted a
JOIN counted b ON (a.cohort, a.header_sample) = (b.cohort, b.header_sample) AND a.file_name < b.file_name
LEFT JOIN compared c ON (c.cohort, c.file_a, c.file_b) = (a.cohort, a.file_name, b.file_name)
