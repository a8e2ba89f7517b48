-- One row per file and site at which the file has a passing call.
SELECT DISTINCT cohort, file_name, chrom, pos FROM decoded_records WHERE passes AND pos IS NOT NULL
