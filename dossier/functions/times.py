"""Result times, which are stored as text in two forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first form written by the generator, taken as UTC wall time.
DAY_FIRST = r"^(\d{2})-(\d{2})-(\d{4}) (\d{2}):(\d{2}):(\d{2})\z"
# ISO form written by the database default: optional fraction and an hour offset.
ISO_OFFSET = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2}(?:\.\d{1,6})?)([+-]\d{2})\z"


def _wall_time(y, mo, d, h, mi, s) -> Column:
    """A timestamp without zone, or NULL for impossible fields (31 February, hour 24, second 60)."""
    hour = h.cast("int")
    minute = mi.cast("int")
    seconds = s.try_cast("decimal(8,6)")
    valid = (hour < 24) & (minute < 60) & (seconds < 60)
    return F.when(
        valid,
        F.try_make_timestamp_ntz(y.cast("int"), mo.cast("int"), d.cast("int"), hour, minute, seconds),
    )


def result_time(text: Column | str) -> Column:
    """Convert stored result-time text to TIMESTAMP_NTZ in UTC; NULL when unreadable.

    Accepts the whole string only, with no surrounding blanks: `dd-MM-yyyy HH:mm:ss` (UTC wall
    time) or `yyyy-MM-dd HH:mm:ss[.ffffff]±HH`, shifted by its offset to UTC. Independent of the
    session time zone. One pattern match picks the form; the fields then sit at fixed positions.
    """
    t = F.col(text) if isinstance(text, str) else text

    def at(pos, length):
        return F.substring(t, pos, length)

    day_first = _wall_time(at(7, 4), at(4, 2), at(1, 2), at(12, 2), at(15, 2), at(18, 2))
    seconds = F.substring(t, F.lit(18), F.length(t) - F.lit(20))
    iso_local = _wall_time(at(1, 4), at(6, 2), at(9, 2), at(12, 2), at(15, 2), seconds)
    offset_hours = F.substring(t, -3, 3).cast("int")
    iso = iso_local - F.make_dt_interval(F.lit(0), offset_hours)
    return (
        F.when(t.rlike(DAY_FIRST), day_first)
        .when(t.rlike(ISO_OFFSET), iso)
        .otherwise(F.lit(None).cast("timestamp_ntz"))
    )
