SELECT chrom, pos, ref, alt, count(*) AS n_records,
    count(DISTINCT (f[2]::BIGINT, f[4], f[5])) AS n_spellings,
    count(*) FILTER (f[2]::BIGINT <> pos) AS n_off_site
FROM trimmed_alleles GROUP BY ALL
