"""Shared keys and column lists, and the column headers used in input and output files."""

FILE_KEY = ["cohort", "file_name"]
SITE_KEY = ["chrom", "pos"]
FILE_CHROMOSOME_KEY = [*FILE_KEY, "chrom"]
SHEET_ROW_KEY = ["cohort", "row_no"]
PERSON_KEY = ["cohort", "sample_id"]

ATTRIBUTE_COLUMNS = ["age", "ancestry", "iq"]
SHEET_COLUMNS = ["sample_id", *ATTRIBUTE_COLUMNS]
COUNTER_COLUMNS = ["n_records", "after_gt_het", "after_dp", "after_gq", "het_count"]
MANIFEST_COLUMNS = [*SHEET_COLUMNS, "cohort", "gz_file", "line_count", "note"]
COUNTS_COLUMNS = [
    *SHEET_COLUMNS,
    "cohort",
    "gz_file",
    "filtered_gz_file",
    *COUNTER_COLUMNS,
]
PUBLISHED_COLUMNS = [*SHEET_COLUMNS, "cohort", "het_count"]
MEASURE_COLUMNS = ["age", "iq", "het_count"]

# Header for each column in sample sheets, manifests, logs, counts files and published tables.
COLUMN_HEADERS = {
    "sample_id": "SampleID",
    "age": "Age",
    "ancestry": "Ancestry",
    "iq": "IQ",
    "cohort": "Cohort",
    "gz_file": "GZ_File",
    "line_count": "Line_Count",
    "note": "Note",
    "filtered_gz_file": "Filtered_GZ_File",
    "n_records": "N_Records",
    "after_gt_het": "After_GT_Het",
    "after_dp": "After_DP",
    "after_gq": "After_GQ",
    "het_count": "Het_Count",
}

# Manifest ``note`` values for a sample sheet row with zero, one or multiple matching files.
MISSING = "MISSING"
NORMAL = "NORMAL"
MULTIPLE_MATCH = "MULTIPLE_MATCH"
