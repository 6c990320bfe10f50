"""Column expressions shared by the loads and reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def location_label(city: str | Column = "order_city", state: str | Column = "order_state",
                   country: str | Column = "order_country") -> Column:
    """City, state and country joined by ', '; NULL when any part is NULL; parts are not trimmed."""
    return F.concat(col(city), F.lit(", "), col(state), F.lit(", "), col(country))


def fill_default(c: str | Column, value) -> Column:
    """Replace NULL by a default value."""
    return F.coalesce(col(c), F.lit(value))


def is_masked(email: str | Column = "email") -> Column:
    """True when the e-mail contains '*'; a NULL e-mail is not masked."""
    return F.coalesce(col(email).contains("*"), F.lit(False))


def money(c: str | Column = "total_paid") -> Column:
    """A 2-decimal money value as an exact decimal, so sums do not depend on row order."""
    return col(c).cast(MONEY)


def money_sum(c: str | Column = "total_paid") -> Column:
    """Exact sum of 2-decimal amounts, rounded half up to 2 places, returned as DOUBLE."""
    return F.round(F.sum(money(c)), 2).cast("double")


def ticket_sum(c: str | Column = "quantity") -> Column:
    """Sum of quantities as BIGINT, 0 when every value is NULL."""
    return F.coalesce(F.sum(col(c).cast("bigint")), F.lit(0).cast("bigint"))


def text_form(c: str | Column) -> Column:
    """The decimal text of a value, as a string comparison sees it."""
    return col(c).cast("string")


def timestamp_text(c: str | Column) -> Column:
    """A timestamp as 'yyyy-MM-dd HH:mm:ss' in the session zone (UTC for all jobs)."""
    return F.date_format(col(c), "yyyy-MM-dd HH:mm:ss")


def week_of_month(ts: str | Column) -> Column:
    """Days 1-7 are week 1, 8-14 week 2, and so on, whatever the weekday."""
    return (F.floor((F.dayofmonth(col(ts)) - 1) / 7) + 1).cast("int")


def is_weekend(ts: str | Column) -> Column:
    """Saturday or Sunday; NULL for a NULL timestamp."""
    return F.dayofweek(col(ts)).isin(1, 7)


def calendar_columns(ts: str | Column = "order_date") -> dict[str, Column]:
    """Every calendar attribute a date member can carry, computed from one timestamp in UTC."""
    t = col(ts)
    return {
        "shortdate": F.date_format(t, "MM-dd-yyyy"),
        "day": F.dayofmonth(t),
        "day_name": F.date_format(t, "EEEE"),
        "month": F.month(t),
        "month_name": F.date_format(t, "MMMM"),
        "week_of_month": week_of_month(t),
        "year": F.year(t),
        "week_of_year": F.weekofyear(t),
        "quarter_number": F.quarter(t),
        "is_weekend": is_weekend(t),
    }


def nulls_last_key(*cols: str | Column) -> Column:
    """A struct that sorts its inputs ascending with NULL after every value.

    ``min`` of this struct picks, per group, the attribute tuple that sorts
    first comparing attributes in order, NULL last. It runs as a partial
    aggregate, so a hot key is combined before the shuffle.
    """
    return F.struct(*[F.struct(col(c).isNull().alias("n"), col(c).alias("v")).alias(f"a{i}")
                      for i, c in enumerate(cols)])


def unpack_nulls_last(packed: str | Column, names: list[str]) -> list[Column]:
    """Inverse of :func:`nulls_last_key`: the attribute columns of a packed tuple."""
    p = col(packed)
    return [p.getField(f"a{i}").getField("v").alias(n) for i, n in enumerate(names)]


def repaired_location(*parts: str) -> Column:
    """A location label from the parts that are known; ``No Location`` if none is."""
    return F.when(F.coalesce(*parts).isNotNull(), F.concat_ws(", ", *parts)).otherwise("No Location")


def row_digest(columns: Sequence[str], doubles: Sequence[str] = ()) -> Column:
    """32 bytes that tell one row from another by the named columns; NULL equals NULL, and 0.0 equals -0.0 in ``doubles``."""
    def named(c: str) -> Column:
        text = (F.col(c) + F.lit(0.0) if c in doubles else F.col(c)).cast("string")
        return F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.unhex(F.sha2(F.concat(*[named(c) for c in columns]), 256))
