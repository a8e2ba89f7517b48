WITH variants AS (
    SELECT *, list_sort([upper(ref), upper(split_part(alt, ',', 1))]) AS bases,
        passes AND regexp_matches(ad, '^[0-9]{1,12},[0-9]{1,12}(,|$)') AS has_reads,
        try_cast(split_part(ad, ',', 1) AS DOUBLE) AS ref_reads,
        try_cast(split_part(ad, ',', 2) AS DOUBLE) AS alt_reads
    FROM decoded_records WHERE is_variant
)
SELECT cohort, file_name, count(pos) AS n_variants, avg((NOT no_call)::INT) AS call_rate,
    avg(depth) FILTER (length(dp) <= 12) AS mean_dp,
    count(*) FILTER (gt IN ('0|1', '1|0', '0/1', '1/0'))
        / nullif(count(*) FILTER (gt IN ('1|1', '1/1')), 0) AS het_hom_ratio,
    count(*) FILTER (passes AND bases IN (['A', 'G'], ['C', 'T'])) / nullif(
        count(*) FILTER (passes AND bases IN (['A', 'C'], ['A', 'T'], ['C', 'G'], ['G', 'T'])), 0
    ) AS ti_tv,
    sum(alt_reads) FILTER (has_reads) / nullif(sum(ref_reads + alt_reads) FILTER (has_reads), 0)
        AS allele_balance
FROM variant_files LEFT JOIN variants USING (cohort, file_name) GROUP BY ALL
