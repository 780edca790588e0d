"""SQL rules that derive check statuses from metrics, shared by batch and streaming checks."""

from tablevet.config import Limits
from tablevet.functions.sql import double

# Check statuses used in reports.
PASSED = "Passed"
FAILED = "Failed"
SKIPPED = "Skipped"
ERROR = "Error"


def status_from_failure(condition: str) -> str:
    """Build a status expression: ``FAILED`` if the condition is true, otherwise ``PASSED``."""
    return f"IF({condition}, '{FAILED}', '{PASSED}')"


def exceeds_null_limit(
    limits: Limits, null_count: str = "null_count", row_count: str = "row_count"
) -> str:
    """Build a predicate that is true if the null percentage exceeds ``limits.max_null_pct``."""
    # Divide once, as the last step, so a percentage exactly at the threshold compares as equal.
    return f"coalesce(try_divide(({null_count}) * 100, {row_count}) > {double(limits.max_null_pct)}, false)"


def format_null_pct(
    null_count: str = "null_count", row_count: str = "row_count"
) -> str:
    """Format the null percentage, rounded down to an integer, such as ``5%``."""
    return f"concat({floor_null_pct(null_count, row_count)}, '%')"


def floor_null_pct(null_count: str = "null_count", row_count: str = "row_count") -> str:
    """Floor the null percentage in integer arithmetic, so float error cannot turn 29 into 28."""
    return f"({null_count} * 100 div nullif({row_count}, 0))"


def volume_ratio(limits: Limits, row_count: str, trailing_total: str) -> str:
    """Divide a load's row count by the trailing average, yielding 0 if ``trailing_total`` is 0."""
    return f"IF({trailing_total} = 0, 0D, {row_count} * {limits.lookback} / {trailing_total})"


def volume_check_exprs(
    limits: Limits, row_count: str, trailing_total: str
) -> dict[str, str]:
    """Build the ``trailing_avg``, ``ratio`` and ``status`` expressions for a load.

    ``trailing_total`` is the total row count of the loads in the lookback window, or null if there
    are too few. Insufficient history fails the check because the load cannot be validated.
    """
    ratio = volume_ratio(limits, row_count, trailing_total)
    return {
        "trailing_avg": f"{trailing_total} / {limits.lookback}",
        "ratio": ratio,
        "status": status_from_failure(
            f"coalesce({ratio} < {double(limits.min_ratio)}, true)"
        ),
    }
