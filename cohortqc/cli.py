"""Command-line interface: ``python -m cohortqc <command> ...`` runs one job or query."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from cohortqc.catalog import discover_queries, save_query
from cohortqc.functions.calls import STANDARD_FILTER, CallFilter
from cohortqc.genetics.targets import MIN_SHARE
from cohortqc.plans.filtering import BYTES_PER_BATCH, filter_work_list
from cohortqc.plans.full_run import run_folder
from cohortqc.plans.ingest import ingest_study
from cohortqc.plans.merge import merge_files
from cohortqc.plans.pieces import save_piece_index
from cohortqc.plans.publish import publish_folder
from cohortqc.plans.regions import index_tables, save_region_calls
from cohortqc.plans.report import report_folder
from cohortqc.plans.stepwise import run_in_steps
from cohortqc.plans.targets import save_shared_regions, save_target_counts
from cohortqc.plans.verify import verify_folder
from cohortqc.session import build_session
from cohortqc.sources.clustered import cluster_folder

# Maps each command to its job function and positional arguments.
COMMANDS = {
    "run": (run_folder, ["input_dir", "output_dir"]),
    "steps": (run_in_steps, ["input_dir", "output_dir"]),
    "verify": (verify_folder, ["input_dir", "output_dir"]),
    "filter": (filter_work_list, ["work_list", "output_dir"]),
    "merge": (merge_files, ["manifest", "log", "output_dir"]),
    "publish": (publish_folder, ["counts_dir", "output_dir"]),
    "report": (report_folder, ["tables_dir", "output_dir"]),
    "ingest": (ingest_study, ["input_dir", "tables_dir"]),
    "scan": (save_piece_index, ["input_dir", "output_dir"]),
    "index": (index_tables, ["tables_dir", "store_dir"]),
    "lookup": (save_region_calls, ["store_dir", "output_dir"]),
    "shared": (save_shared_regions, ["tables_dir", "output_dir"]),
    "targets": (save_target_counts, ["tables_dir", "bed", "output_dir"]),
    "cluster": (cluster_folder, ["tables_dir", "output_dir"]),
    "query": (save_query, ["name", "tables_dir", "output_dir"]),
}

# Each option is added to every command whose job has a parameter with the same name.
OPTIONS = {
    "strict_quotes": {
        "action": "store_true",
        "help": "take no pair of quotes for a slip",
    },
    "resolve": {
        "action": "store_true",
        "help": "give each id the file that the names force on it",
    },
    "clustered": {
        "action": "store_true",
        "help": "lay the tables out for lookups by range or id",
    },
    "scatter_cells": {
        "action": "store_true",
        "help": "count crowded points in quadtree cells",
    },
    "min_share": {
        "type": float,
        "default": MIN_SHARE,
        "help": "of the files that have blocks",
    },
    "resume": {"action": "store_true", "help": "go on with a stopped run"},
    "batch_bytes": {"type": int, "default": BYTES_PER_BATCH},
    "cohorts": {"nargs": "+", "help": "read only these folders"},
    "regions": {"nargs": "+", "required": True, "metavar": "CHROM:FIRST-LAST"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cohortqc", description="Cohort variant QC on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Show the named queries and what each is for.")
    for name, (job, parameters) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_summary(job), description=job.__doc__
        )
        for parameter in parameters:
            subparser.add_argument(parameter)
        if _accepts_parameter(job, "rule"):
            subparser.add_argument(
                "--genotypes", nargs="+", default=STANDARD_FILTER.genotypes
            )
            subparser.add_argument(
                "--dp-above", type=int, default=STANDARD_FILTER.dp_above
            )
            subparser.add_argument(
                "--gq-from", type=int, default=STANDARD_FILTER.gq_from
            )
        for option, settings in OPTIONS.items():
            if _accepts_parameter(job, option):
                subparser.add_argument(f"--{option.replace('_', '-')}", **settings)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name}: {_summary(query)}"
                for name, query in discover_queries().items()
            )
        )
        return 0
    job, parameters = COMMANDS[args.command]
    options = [option for option in OPTIONS if _accepts_parameter(job, option)]
    job_kwargs = {
        parameter: getattr(args, parameter) for parameter in parameters + options
    }
    if _accepts_parameter(job, "rule"):
        job_kwargs["rule"] = CallFilter(
            tuple(args.genotypes), args.dp_above, args.gq_from
        )
    try:
        job(spark or build_session(), **job_kwargs)
    except (FileNotFoundError, ValueError) as error:
        print(f"cohortqc {args.command}: {error}", file=sys.stderr)
        return 1
    return 0


def _accepts_parameter(job: Callable, parameter: str) -> bool:
    return parameter in inspect.signature(job).parameters


def _summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]
