SELECT cohort, file_name, line_no, chrom, pos, f[3] AS id, ref, alt, f[6] AS qual, f[7] AS "filter",
    f[8] AS info, f[9] AS format_keys, f[10] AS "sample"
FROM decoded_records
