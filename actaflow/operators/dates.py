"""Publication days and their text labels.

Capture times are UTC clocks without zone.  The gazette's day is taken at a
fixed UTC-3 offset, not a named zone: Brasília's past daylight-saving rules
would move some captures to another day.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_LABELS = {"iso": "yyyy-MM-dd", "dmy": "dd-MM-yyyy", "dm": "dd/MM", "dmy_slash": "dd/MM/yyyy"}


MICROS_PER_DAY = 86_400_000_000


def publication_day(ts: Column, offset_hours: int = 3) -> Column:
    """Calendar day of the UTC clock ``ts`` shifted back by ``offset_hours``.

    Computed from the instant's epoch microseconds, so the result does not
    depend on the session time zone.
    """
    shifted = F.unix_micros(ts) - F.lit(offset_hours * 3_600_000_000)
    return F.date_from_unix_date(F.floor(shifted / F.lit(MICROS_PER_DAY)).cast("int"))


def previous_day(day: Column) -> Column:
    return F.date_sub(day, 1)


def date_labels(day: Column) -> list[Column]:
    """The day as iso, dmy, dm and dmy_slash labels."""
    return [F.date_format(day, fmt).alias(name) for name, fmt in DATE_LABELS.items()]


def day_from_text(text: Column, pattern: str = "yyyy-MM-dd") -> Column:
    """The day that ``text`` writes in exactly the digits and signs of
    ``pattern``; any other text gives null."""
    shape = re.sub("[yMd]", "[0-9]", pattern)
    return F.when(text.rlike(f"\\A{shape}\\z"), F.try_to_date(text, pattern))
