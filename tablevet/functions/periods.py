"""Truncate timestamps to the start of a period."""

from pyspark.sql.types import TimestampNTZType

from tablevet.functions.fields import Field

GRAINS = ("raw", "hour", "day")


def period_start(timestamp: Field, grain: str) -> str:
    """Truncate a timestamp to the hour or day, or leave it unchanged for ``raw``.

    ``date_trunc`` interprets ``TIMESTAMP_NTZ`` values in the session time zone, which shifts any
    that fall in a daylight-saving gap. That type is rebuilt from its date and hour instead.
    """
    if grain not in GRAINS:
        raise ValueError(f"the grain is one of {GRAINS}, got {grain!r}")
    if grain == "raw":
        return timestamp.sql
    if not isinstance(timestamp.dtype, TimestampNTZType):
        return f"date_trunc('{grain}', {timestamp.sql})"
    midnight = f"CAST(date({timestamp.sql}) AS TIMESTAMP_NTZ)"
    return (
        midnight
        if grain == "day"
        else f"({midnight} + make_dt_interval(0, hour({timestamp.sql})))"
    )
