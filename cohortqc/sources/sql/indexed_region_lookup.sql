WITH requests(chrom, low, high) AS (
    VALUES ('chr1', 1, 60000000), ('chr1', 50000000, 130000000), ('chr2', 100000001, 101000000),
        ('chr7', 20000001, 120000000), ('chrX', 1, 75000000), ('chrY', 1, 60000000),
        ('1', 1, 60000000)
), spans AS (
    SELECT *, greatest(pos, coalesce(block_end, pos + length(ref) - 1)) AS end_pos
    FROM decoded_records WHERE passes AND pos IS NOT NULL
)
SELECT chrom || ':' || low || '-' || high AS region, cohort, file_name, pos, end_pos, line
FROM spans JOIN requests USING (chrom) WHERE pos <= high AND end_pos >= low
