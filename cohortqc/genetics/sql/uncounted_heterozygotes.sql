WITH supported AS (
    SELECT *, regexp_extract(gt, '^([0-9]{1,12})[|/]([0-9]{1,12})$', ['a', 'b']) AS alleles
    FROM decoded_records WHERE depth > 20 AND quality >= 30
)
SELECT cohort, file_name, count(*) FILTER (is_het) AS n_counted,
    count(*) FILTER (gt IN ('0/1', '1/0')) AS n_unphased,
    count(*) FILTER (try_cast(alleles.a AS BIGINT) <> try_cast(alleles.b AS BIGINT))
        - n_counted - n_unphased AS n_other_allele,
    1 - n_counted / nullif(n_counted + n_unphased + n_other_allele, 0) AS lost_share
FROM variant_files LEFT JOIN supported USING (cohort, file_name) GROUP BY cohort, file_name
