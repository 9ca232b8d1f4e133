"""Command-line interface: ``riskloom QUERY DATA_DIR [options]``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime

from riskloom.catalog import QUERIES, Queries
from riskloom.policy import RagThresholds
from riskloom.session import build_session
from riskloom.sources.csv_files import MULTI_LINE_CONF_KEY


def day(text: str) -> date:
    """Parse an ISO date, or ``today`` as the current UTC date."""
    return datetime.now(UTC).date() if text == "today" else date.fromisoformat(text)


def thresholds(text: str) -> RagThresholds:
    """Parse RAG thresholds in the format ``RED,AMBER``."""
    red, amber = map(int, text.split(","))
    return RagThresholds(red, amber)


# argparse settings for each supported query parameter.
_OPTIONS = {
    "as_of": {"type": day, "help": "reporting date, or 'today'"},
    "since": {"type": day, "help": "date of the earlier report or load"},
    "cut_off": {"type": day, "help": "first day that the model does not learn from"},
    "first_day": {"type": day, "help": "first day shown"},
    "last_day": {"type": day, "help": "last day shown"},
    "dates": {"type": day, "nargs": "+", "help": "reporting dates"},
    "thresholds": {
        "type": thresholds,
        "metavar": "RED,AMBER",
        "help": "lowest score per colour",
    },
    "output_dir": {"help": "folder for the job's stored tables"},
    "resume": {"action": "store_true", "help": "skip dates that are already stored"},
    "files_per_batch": {"type": int, "help": "most files that one micro-batch takes"},
    "database": {"help": "catalog database that receives the tables"},
    "sister_database": {
        "help": "catalog database that receives the tables of the raw CSV files"
    },
    "allowed_share": {"type": float, "help": "share of a unit's checks that may fail"},
    "keep_from": {"type": day, "help": "first day whose records stay in the live logs"},
    "tokenizer": {"help": "tokenizer file, instead of the default in TOKENIZER_DIR"},
    "seed": {"type": int, "help": "draws another sample"},
}


def build_parser(queries: Queries = QUERIES) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per query and an option for each query parameter."""
    parser = argparse.ArgumentParser(
        prog="riskloom", description="Run a report or job."
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in queries.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "data_dir", help="folder of input tables, or catalog:DATABASE"
        )
        subparser.add_argument(
            "--csv-multi-line",
            choices=["true", "false"],
            help="whether CSV fields may hold line breaks; saying so saves a scan",
        )
        subparser.add_argument(
            "--save-to", help="write the result as Parquet to this new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print otherwise"
        )
        for parameter in list(inspect.signature(query).parameters)[2:]:
            flag = f"--{parameter.replace('_', '-')}"
            subparser.add_argument(
                flag, default=argparse.SUPPRESS, **_OPTIONS[parameter]
            )
    return parser


def main(argv: Sequence[str] | None = None, queries: Queries = QUERIES) -> None:
    """Run the selected query and print or save its result."""
    options = vars(build_parser(queries).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    query_name, output_path, num_rows = (
        options.pop(name) for name in ("query", "save_to", "show")
    )
    spark = build_session()
    data_dir = options.pop("data_dir")
    if multi_line := options.pop("csv_multi_line"):
        spark.conf.set(MULTI_LINE_CONF_KEY, multi_line)
    result_df = queries[query_name](spark, data_dir, **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=40)
