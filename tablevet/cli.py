"""Check one table and emit its report as JSON."""

import argparse
import logging
import time
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tablevet.config import DEFAULT_LIMITS, Limits
from tablevet.errors import QUERY_EXCEPTIONS, TableLoadError, format_error
from tablevet.functions import rules
from tablevet.operators.scope import PerKey
from tablevet.plans.checks import CHECK_NAMES
from tablevet.plans.report import emit_json
from tablevet.plans.suite import check_table
from tablevet.sources.catalog import register_parquet

EXIT_OK = 0
EXIT_CHECKS_FAILED = 1
EXIT_NOT_CHECKED = 2

_log = logging.getLogger("tablevet")


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return its exit code. Only the report is written to stdout."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    _log.setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName("tablevet")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )

    partition_filters = defaultdict(list)
    for column, value in args.partition:
        partition_filters[column].append(value)
    per_key_filters = [
        PerKey(columns.split(","), condition)
        for columns, condition in args.where_per_key
    ]
    start_time = time.monotonic()
    try:
        if args.parquet:
            register_parquet(spark, args.table_schema, args.table_name, args.parquet)
        report = check_table(
            spark,
            args.table_schema,
            args.table_name,
            args.key_columns,
            args.lud_column,
            partition_filters,
            where=[*args.where, *per_key_filters],
            checks=args.checks,
            limits=Limits(args.max_null_pct, args.lookback, args.min_ratio),
        )
        emit_json(report, args.output)
    except (ValueError, OSError, TableLoadError, *QUERY_EXCEPTIONS) as error:
        _log.error("%s", format_error(error))
        return EXIT_NOT_CHECKED
    _log.info("Checked %s in %.1f s", args.table_name, time.monotonic() - start_time)

    failures = report.where(report.status.isin(rules.FAILED, rules.ERROR))
    return EXIT_CHECKS_FAILED if args.strict and not failures.isEmpty() else EXIT_OK


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tablevet", description=__doc__)
    add = parser.add_argument
    add("table_schema", help="the schema that holds the table")
    add("table_name", help="the table or view to check")
    add(
        "--key-columns",
        nargs="*",
        required=True,
        help="the columns that should identify a row",
    )
    add("--lud-column", help="the last-update column; each of its values is one load")
    add(
        "--partition",
        type=_parse_column_value,
        action="append",
        default=[],
        metavar="COLUMN=VALUE",
        help="check only these rows; repeat it to pool values or to combine columns",
    )
    add(
        "--where",
        action="append",
        default=[],
        metavar="SQL",
        help="check only these rows",
    )
    add(
        "--where-per-key",
        nargs=2,
        action="append",
        default=[],
        metavar=("COLUMN[,COLUMN]", "SQL"),
        help="the same for a condition on these columns alone, decided once for each of their"
        " values; use it for subqueries on large tables",
    )
    add(
        "--checks",
        nargs="+",
        choices=CHECK_NAMES,
        default=CHECK_NAMES,
        help="run only these",
    )
    add(
        "--max-null-pct",
        type=float,
        default=DEFAULT_LIMITS.max_null_pct,
        help="nulls allowed",
    )
    add(
        "--lookback",
        type=int,
        default=DEFAULT_LIMITS.lookback,
        help="loads to compare with",
    )
    add(
        "--min-ratio",
        type=float,
        default=DEFAULT_LIMITS.min_ratio,
        help="least size of a load",
    )
    add(
        "--parquet",
        metavar="PATH",
        help="register these files as the table if it is unknown",
    )
    add(
        "--output",
        metavar="FILE",
        help="write the report to this new file instead of printing it",
    )
    add(
        "--strict",
        action="store_true",
        help="exit with status 1 if a check fails or errs",
    )
    return parser


def _parse_column_value(text: str) -> tuple[str, str]:
    column, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected COLUMN=VALUE, got {text!r}")
    return column, value
