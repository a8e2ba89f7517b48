"""A small, deliberately corrupted synthetic study that covers every known edge case.

Line numbers and positions span a wide range so that running aggregates cross many buckets.
"""

import random
from datetime import UTC, datetime, timedelta

from tests.builders import CASE_RECORDS, HEADERS, block, call, record

COHORTS = [
    "Cohort_2",
    "Cohort_10",
    "Cohort_a b+%41[1]{x}:é=",
    "Cohort_",
    "cohort_trial",
    "007",
]
SAMPLE_IDS = ["S1", "S10", "S2", "001", "1", "NA", "_x", ".y", "a b"]
SAMPLE_IDS += ["p+q%20", "[z]*?", "k:1", "𝔘é", '"q"']
CELL_VALUES = [
    None,
    "",
    "NA",
    "nan",
    "#N/A N/A",
    " NA",
    "41",
    "41.0",
    " 41 ",
    "+7",
    "1e2",
    ".5",
    "5.",
]
CELL_VALUES += [
    "-0",
    "-9",
    "41d",
    "0x10",
    "1e999",
    "Infinity",
    "４１",
    "41\u2028",
    "130",
    "250",
    "999",
]
ANCESTRIES = [None, "", "NA", "Coastal", "Coastal", "Steppe", "Steppe "]
ANCESTRIES += ['"Hill"', "#1", "a\\b", "海"]
GENOTYPES = [
    "0|1",
    "1|0",
    "0/1",
    "1/0",
    "1|1",
    "1/1",
    "0/0",
    "0|0",
    "0|2",
    "2/2",
    "01|1",
    "00|1",
]
GENOTYPES += [".", "./.", ".|.", "./1", "1", "", "0|1|1", "0|1 ", "1/1234567890123"]
NUMERIC_FIELD_VALUES = ["0", "20", "21", "29", "30", "025", "104"]
NUMERIC_FIELD_VALUES += [".", "", "+25", "25.0", "٢٥", "25\x85", "9" * 400]
POSITIONS = [
    0,
    1,
    249_999,
    250_000,
    2**22 - 1,
    2**22,
    2**22 + 1,
    2**24,
    10**12 - 1,
    "007",
]
POSITIONS += ["", "x", "-5", "1" * 13]
INFO_VALUES = ["."] * 6 + [
    "END=3",
    "A;END=x;END=4194304;END=9",
    "XEND=9",
    "END=",
    "END=999999999999",
]
START_TIME = datetime(2025, 3, 30, tzinfo=UTC)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    samples, files = _make_deliveries(rng)
    manifests, logs = _make_saved_runs(rng)
    tables = {
        "samples": samples,
        "input_files": files,
        "gvcf_lines": _make_variant_lines(rng, files),
        "sheet_uploads": _make_uploads(rng),
        "saved_manifests": manifests,
        "run_logs": logs,
        "counts_lines": _make_counts_lines(rng),
        "published_rows": _make_published_rows(rng),
    }
    tables["dense_lines"] = tables["gvcf_lines"]
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _add_line_numbers(rng: random.Random, key: tuple, lines: list[str]) -> list[tuple]:
    line_numbers = sorted(rng.sample(range(-100_000, 400_000), len(lines)))
    return [(*key, line_no, line) for line_no, line in zip(line_numbers, lines)]


def _random_attributes(rng: random.Random) -> tuple:
    age, iq = (
        rng.choice([rng.choice(CELL_VALUES), str(rng.randint(60, 90))]) for _ in "ai"
    )
    return age, rng.choice(ANCESTRIES), iq


def _make_deliveries(rng: random.Random) -> tuple[list, list]:
    samples, files = [], []
    for cohort in [*COHORTS, "Cohort_no_sheet"]:
        sample_ids = rng.sample(SAMPLE_IDS, 12) + rng.choices(
            [*SAMPLE_IDS, "", "S2.gvcf.gz"], k=4
        )
        if cohort in COHORTS:
            for index, sample_id in enumerate(sample_ids):
                samples.append(
                    (cohort, 40_000 * index, sample_id, *_random_attributes(rng))
                )
        file_names = [
            f"{sample_id}.gvcf.gz" for sample_id in rng.sample(SAMPLE_IDS, 12)
        ]
        for file_name in [
            *file_names,
            "001_L2.gz",
            ".gz",
            "S2.GZ",
            "nobody.gz",
            "metadata.tsv",
        ]:
            modified_at = START_TIME + timedelta(
                days=rng.randrange(20), microseconds=len(file_name) % 2
            )
            delay = timedelta(hours=rng.choice([0, 48, 49, 2000, 5000]))
            files.append(
                (
                    cohort,
                    file_name,
                    rng.randrange(10**10),
                    modified_at,
                    modified_at + delay,
                )
            )
    samples.append(("Cohort_of_one", 1, "", "30", "Coastal", "100"))
    files.append(("Cohort_of_one", "only.gz", 1, START_TIME, START_TIME))
    return samples, files


def _make_edge_case_record(rng: random.Random) -> str:
    format_keys = rng.sample(
        ["GT", "DP", "GQ", "AD", "MIN_DP", "DP"], rng.randint(2, 6)
    )
    values_by_key = {
        "GT": GENOTYPES + ["0|1"] * 9,
        "AD": ["9,14", "0,0,3", "7", "x,2", "3,", "."],
    }
    sample_values = [
        rng.choice(values_by_key.get(key, NUMERIC_FIELD_VALUES + ["45"] * 20))
        for key in [*format_keys, "extra"]
    ]
    return record(
        rng.choice(POSITIONS),
        ":".join(sample_values[: len(format_keys) + rng.choice([0, 0, 0, -1, 1])]),
        ":".join(format_keys),
        chrom=rng.choice(["chr1", "chr1", "1", ""]),
        ref=rng.choice(["A", "c", "AT", ""]),
        alt=rng.choice(["G", "t,<NON_REF>", "C,G", "a", "<*>"]),
        info=rng.choice(INFO_VALUES),
        qual=rng.choice(["50", "1e1", ".", "NaN"]),
    ) + rng.choice(["", "", "", "\t0|1:99:99"])


def _make_variant_lines(rng: random.Random, files: list[tuple]) -> list[tuple]:
    file_keys = [file[:2] for file in files if file[1].endswith(".gz")] + [
        ("Cohort_2", "unlisted.gz")
    ]
    contents = []
    for file_index, (_, file_name) in enumerate(file_keys):
        column_header = HEADERS[1][:-1] + rng.choice(
            [file_name.removesuffix(".gvcf.gz"), "S1", "stranger"]
        )
        lines = [_make_edge_case_record(rng) for _ in range(25)]
        lines += [
            call(k * 3_000_000, rng.choice(["1|1"] * 7 + ["0|1"])) for k in range(1, 25)
        ]
        lines += [
            block(k * 5_000_000, k * 5_000_000 + rng.randrange(10**7)) for k in range(4)
        ]
        # Adjacent files share rare variant sites, which links them into long chains of related samples.
        lines += [call(5 * file_index + k, "1|0", chrom="chrX") for k in range(10)]
        lines += [
            "",
            "chr1\tcut",
            "#late",
            "#CHROM\tshort",
            column_header,
            *rng.choices(lines, k=3),
        ]
        contents.append(rng.sample(lines, len(lines)))
    duplicate_lines = contents[0]
    special_cases = [
        [],
        [],
        HEADERS,
        ["", "cut"],
        CASE_RECORDS,
        duplicate_lines + ["#more"],
        duplicate_lines,
        duplicate_lines[::-1],
    ]
    for file_index, lines in zip(
        rng.sample(range(1, len(file_keys)), len(special_cases)), special_cases
    ):
        contents[file_index] = lines
    rows = [
        row
        for key, lines in zip(file_keys, contents)
        for row in _add_line_numbers(rng, key, lines)
    ]
    return [*rows, ("Cohort_without_records", "h.gz", 1, "#")]


def _quote_cell(text: str) -> str:
    return '"' + text.replace('"', '""') + '"'


def _make_tsv_lines(rng: random.Random, columns: list[str], make_cell) -> list[str]:
    columns = rng.sample(columns, len(columns) - (rng.random() < 0.25))
    columns += rng.choice([[], ["age"], columns[:1]])
    lines = [
        "\t".join(rng.choice([column, column, f'"{column}"']) for column in columns),
        "",
        "\t",
    ]
    for _ in range(12):
        cells = [make_cell(column) or "" for column in columns] + ["surplus"]
        cells = [rng.choice([text] * 5 + [_quote_cell(text)]) for text in cells]
        lines.append("\t".join(cells[: len(columns) + rng.choice([0, 0, 0, 0, -1, 1])]))
    return lines


def _make_uploads(rng: random.Random) -> list[tuple]:
    def make_cell(column: str) -> str | None:
        return rng.choice(
            [*SAMPLE_IDS, "", "new"]
            if column == "SampleID"
            else [*CELL_VALUES, '"', '"a']
        )

    return [
        row
        for cohort in COHORTS
        for day in range(3)
        for row in _add_line_numbers(
            rng,
            (cohort, START_TIME + timedelta(days=day)),
            _make_tsv_lines(rng, ["SampleID", "Age", "Ancestry", "IQ"], make_cell),
        )
    ]


def _make_saved_runs(rng: random.Random) -> tuple[list, list]:
    paths = [
        "/d/Cohort_2/a.gz",
        "/d/Cohort_10/a.gz",
        "b.gz",
        "/b.gz",
        "d/my file.gz",
        "d/c.gz.gz",
    ]
    paths += ["/d/", "/d/NA", "NA", "", None, "d/é"]
    status_prefixes = ["[OK] "] * 8 + ["[OK]", " [OK] ", "[ok] ", "[ERROR] "]
    input_fields = [
        "in=a.gz",
        "in=a.gz",
        "in=b.gz",
        "in=my file.gz",
        "in=NA",
        "in=é",
        "in=",
        "login=b.gz",
    ]
    input_fields += [
        "éin=b.gz",
        "x=in=b.gz",
        "(in=c.gz.gz",
        "in=x\u00a0in=b.gz",
        "²in=a.gz",
    ]
    other_fields = [
        "out=o.gz",
        "out=NA",
        "N_Records=9",
        "After_DP=7.0",
        "After_GQ=" + "1" * 13,
    ]
    other_fields += ["k=", "=v"]
    manifests, logs = [], []
    for run in range(8):
        manifests += 2 * [
            (
                run,
                rng.choice(["S1", "001", "NA", None]),
                *_random_attributes(rng),
                rng.choice([*COHORTS[1:3], "a/b", "NA", None]),
                rng.choice(paths),
                "12",
                rng.choice(["NORMAL", "NORMAL", "normal", "MISSING", None]),
                rng.choice([None, None, "NA", "by_hand.gz"]),
            )
            for _ in range(25)
        ]
        lines = [
            rng.choice(status_prefixes)
            + rng.choice([" ", " ", "\t", "\u2003", "\x1f"]).join(
                [rng.choice(input_fields), *rng.sample(other_fields, 3)]
                + [f"Het_Count={rng.randrange(4)}" for _ in range(rng.randrange(3))]
            )
            for _ in range(20)
        ]
        logs += _add_line_numbers(rng, (run + 1,), lines)
    return manifests, logs


def _make_counts_lines(rng: random.Random) -> list[tuple]:
    count_columns = ["N_Records", "After_GT_Het", "After_DP", "After_GQ", "Het_Count"]

    def make_cell(column: str) -> str | None:
        if column in count_columns:
            return rng.choice(
                ["7"] * 30 + ["07", "8", "6", "7.0", "7.5", "NA", "1e15", "-3"]
            )
        return rng.choice(CELL_VALUES + SAMPLE_IDS)

    stems = [*COHORTS, "Cohort_1", "Cohort_01", "Cohort", "all_cohorts"]
    file_names = [f"{stem}_progressive_counts.tsv" for stem in stems]
    columns = ["SampleID", "Age", "Ancestry", "IQ", "Cohort", *count_columns]
    return [
        row
        for file_name in [*file_names, file_names[0] + ".bak"]
        for row in _add_line_numbers(
            rng, (file_name,), _make_tsv_lines(rng, columns, make_cell)
        )
    ]


def _make_published_rows(rng: random.Random) -> list[tuple]:
    rows = [
        (
            f"{cohort}.parquet",
            rng.choice([*SAMPLE_IDS, None]),
            *_random_attributes(rng),
            rng.choice([cohort] * 9 + [None]),
            rng.choice([str(rng.randint(900, 999))] * 3 + [rng.choice(CELL_VALUES)]),
        )
        for cohort in COHORTS
        for _ in range(60)
    ]
    rows += [("_flat.parquet", "007", "0.1", None, None, "Cohort_flat", "0")] * 12
    return [*rows, *rows[:9], ("single", None, "x", "NA", "007", "", "5.0")]
