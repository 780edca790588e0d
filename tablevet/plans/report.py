"""Report formats: flat metrics for SQL and dashboards, nested JSON for people and scripts."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablevet.functions import rules
from tablevet.functions.sql import literal, quote_identifiers
from tablevet.sources.files import Files

_ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"


def metric_rows(report: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per check, column and metric, with the check's ``status`` and ``message``.

    A check without metrics yields one row, with column ``*`` and metric ``error`` or ``none``.
    """
    return report.selectExpr("*", "inline_outer(metrics)").selectExpr(
        *quote_identifiers(by),
        "check_name",
        "coalesce(column_name, '*') AS column_name",
        f"coalesce(metric, IF(status = '{rules.ERROR}', 'error', 'none')) AS metric",
        "metric_value",
        "status",
        "message",
    )


def format_report_rows(report: DataFrame) -> DataFrame:
    """Return one row per check, with an ISO 8601 timestamp and details as a JSON string."""
    checked_at = f"date_format(checked_at, {literal(_ISO_TIMESTAMP)}) AS checked_at"
    return report.selectExpr(
        "check_name", "position", "status", checked_at, "details", "message"
    )


def to_dict(report: DataFrame) -> dict[str, dict]:
    """Collect one table's report as ``{check name: {status, timestamp, details}}``, in report order.

    For a check that was skipped or could not run, ``details`` holds its message.
    """
    rows = sorted(format_report_rows(report).collect(), key=lambda row: row.position)
    return {
        row.check_name: {
            "status": row.status,
            "timestamp": row.checked_at,
            "details": row.message if row.details is None else json.loads(row.details),
        }
        for row in rows
    }


def emit_json(report: DataFrame, path: str | None = None) -> None:
    """Write one table's report to a new file as indented JSON, or print it if ``path`` is None."""
    text = json.dumps(to_dict(report), indent=4)
    if path is None:
        print(text)
    else:
        Files(report.sparkSession).create_text(path, text + "\n")
