"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def epoch_to_timestamp(epoch_seconds: Column) -> Column:
    """Epoch seconds (double) to an instant, rounded to the nearest
    microsecond with ties to even (``timestamp_seconds`` would truncate).

    Only the fraction is multiplied: a whole epoch times a million has more
    digits than a double holds."""
    whole = F.floor(epoch_seconds)
    micros = F.bround((epoch_seconds - whole) * F.lit(1_000_000.0), 0).cast("long")
    return F.timestamp_micros(whole * F.lit(1_000_000) + micros)


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of an instant, whatever the session zone."""
    micros = F.unix_micros(ts)
    day = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(day.cast("int"))
