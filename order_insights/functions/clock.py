"""Clock text: times of day stored as free text.

``order_time`` and ``delivery_time`` arrive as text. A value is valid when,
after trimming blanks, it reads ``H:MM``, ``HH:MM``, ``H:MM:SS`` or
``HH:MM:SS`` with an optional fraction of up to six digits on the seconds,
hour 0 to 23 and minute and second 0 to 59, or is exactly ``24:00:00``
(86,400 seconds). Anything else is a missing time.

All parsing is built-in column expressions, so it stays inside whole-stage
codegen. The canonical value is whole microseconds since midnight, which keeps
the fraction exact and makes later arithmetic integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# hours, minutes, optional seconds, optional fraction of the seconds
CLOCK_PATTERN = r"^([0-9]{1,2}):([0-5][0-9])(?::([0-5][0-9])(?:\.([0-9]{1,6}))?)?$"
MIDNIGHT_END = "24:00:00"
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def clock_micros(col: Column | str) -> Column:
    """Microseconds since midnight as ``bigint``; NULL when missing or invalid.

    One regular-expression match validates the text; the pieces are then cut
    with plain string functions, which are far cheaper than a regex
    extraction per piece.
    """
    text = F.trim(F.col(col) if isinstance(col, str) else col)
    matched = text.rlike(CLOCK_PATTERN)
    parts = F.split(text, ":")
    hours = F.try_element_at(parts, F.lit(1)).cast("bigint")
    minutes = F.try_element_at(parts, F.lit(2)).cast("bigint")
    sec_text = F.try_element_at(parts, F.lit(3))
    seconds = F.coalesce(F.substring_index(sec_text, ".", 1).cast("bigint"), F.lit(0))
    fraction = F.when(F.instr(sec_text, ".") > 0, F.rpad(F.substring_index(sec_text, ".", -1), 6, "0").cast("bigint"))
    micros = ((hours * 60 + minutes) * 60 + seconds) * MICROS_PER_SECOND + F.coalesce(fraction, F.lit(0))
    return (
        F.when(text == MIDNIGHT_END, F.lit(MICROS_PER_DAY).cast("bigint"))
        .when(matched, F.when(hours <= 23, micros))
        .otherwise(F.lit(None).cast("bigint"))
    )


def is_valid_clock(col: Column | str) -> Column:
    """True when the text is a valid clock value (NULL input gives NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(clock_micros(c).isNotNull())


def clock_seconds(col: Column | str) -> Column:
    """Seconds since midnight as ``double``, fraction kept."""
    return clock_micros(col).cast("double") / MICROS_PER_SECOND


def clock_interval(col: Column | str) -> Column:
    """Time since midnight as ``interval day to second``."""
    micros = clock_micros(col)
    return F.make_dt_interval(secs=(micros.cast("decimal(20,0)") / MICROS_PER_SECOND).cast("decimal(18,6)"))


def clock_text(interval: Column | str) -> Column:
    """The clock text of a time since midnight, so that ``clock_micros`` reads the same value back."""
    part = {unit: F.extract(F.lit(unit), interval) for unit in ("DAY", "HOUR", "MINUTE", "SECOND")}
    hours, minutes = (F.lpad(x.cast("string"), 2, "0") for x in (part["DAY"] * 24 + part["HOUR"], part["MINUTE"]))
    seconds = F.lpad(part["SECOND"].cast("string"), 9, "0")  # always six decimals
    return F.concat(hours, F.lit(":"), minutes, F.lit(":"), F.when(seconds.endswith(".000000"), F.left(seconds, F.lit(2))).otherwise(seconds))


def placement_micros(date_col: Column | str, time_col: Column | str) -> Column:
    """Epoch microseconds of a date plus a clock value, read as UTC."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.unix_date(d).cast("bigint") * MICROS_PER_DAY + clock_micros(time_col)


# The same clock rule in DuckDB SQL, for reference queries. ``{x}`` is the text column.
CLOCK_MICROS_SQL = (
    "(CASE WHEN trim({x}) = '24:00:00' THEN CAST(86400000000 AS BIGINT) "
    "WHEN regexp_matches(trim({x}), '^([0-9]{{1,2}}):([0-5][0-9])(:([0-5][0-9])([.][0-9]{{1,6}})?)?$') "
    "AND TRY_CAST(split_part(trim({x}), ':', 1) AS BIGINT) <= 23 THEN "
    "((CAST(split_part(trim({x}), ':', 1) AS BIGINT) * 60 + CAST(split_part(trim({x}), ':', 2) AS BIGINT)) * 60 "
    "+ coalesce(CAST(nullif(split_part(split_part(trim({x}), ':', 3), '.', 1), '') AS BIGINT), 0)) * 1000000 "
    "+ coalesce(CAST(rpad(nullif(split_part(split_part(trim({x}), ':', 3), '.', 2), ''), 6, '0') AS BIGINT), 0) END)"
)


def clock_micros_sql(column: str) -> str:
    """The clock rule as a DuckDB expression over ``column``."""
    return CLOCK_MICROS_SQL.format(x=column)


def duration_us_sql(order_col: str, delivery_col: str) -> str:
    """Wrapped order-to-delivery microseconds as a DuckDB expression."""
    o = clock_micros_sql(order_col)
    d = clock_micros_sql(delivery_col)
    return f"(CASE WHEN {d} - {o} < 0 THEN {d} - {o} + 86400000000 ELSE {d} - {o} END)"
