-- Every ALT allele of the dense study's variant records, trimmed, beside the record's fields f.
WITH variants AS (
    SELECT *, list_zip(string_split(f[9], ':'), string_split(f[10], ':'), true) AS pairs
    FROM (SELECT *, string_split(line, chr(9)) AS f FROM dense_lines WHERE NOT starts_with(line, '#'))
    WHERE len(f) >= 10 AND regexp_full_match(f[2], '[0-9]{1,12}')
      AND NOT regexp_matches(f[8], '(^|;)END=[0-9]{1,12}(;|$)')
), alleles AS (
    SELECT cohort, file_name, line_no, f, unnest(string_split(f[5], ',')) AS allele,
        generate_subscripts(string_split(f[5], ','), 1)::INT AS allele_no,
        list_filter(pairs, lambda p: p[1] = 'GT')[-1][2] AS genotype,
        list_transform(
            string_split(list_filter(pairs, lambda p: p[1] = 'AD')[-1][2], ','),
            lambda n: CASE WHEN regexp_full_match(n, '[0-9]{1,12}') THEN n::BIGINT END
        ) AS reads
    FROM variants
), cased AS (
    SELECT *, regexp_full_match(f[4] || ',' || allele, '[A-Za-z]+,[A-Za-z]+') AS is_plain,
        if(is_plain, upper(f[4]), f[4]) AS r, if(is_plain, upper(allele), allele) AS a,
        if(is_plain, least(length(f[4]), length(allele)), 1) AS shortest
    FROM alleles WHERE allele NOT IN ('', '.', '<NON_REF>', '<*>')
), tails AS (
    SELECT *, list_max(list_filter(range(shortest), lambda n: right(r, n) = right(a, n))) AS tail FROM cased
), heads AS (
    SELECT *, list_max(list_filter(range(shortest - tail), lambda n: left(r, n) = left(a, n))) AS head
    FROM tails
)
SELECT cohort, file_name, line_no, allele_no, f[1] AS chrom, f[2]::BIGINT + head AS pos,
    r[head + 1 : length(r) - tail] AS ref, a[head + 1 : length(a) - tail] AS alt,
    CASE WHEN regexp_full_match(genotype, '([0-9]{1,12}|\.)([|/]([0-9]{1,12}|\.))*') THEN array_to_string(
        list_transform(
            regexp_extract_all(genotype, '[0-9]+|.'),
            lambda part: coalesce((try_cast(part AS BIGINT) = allele_no)::INT::VARCHAR, part)
        ), ''
    ) END AS gt,
    reads[1] AS ref_reads, reads[allele_no + 1] AS alt_reads, f
FROM heads
