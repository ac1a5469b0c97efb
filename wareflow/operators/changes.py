"""What differs between two states of a table: whole months, or rows by key."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wareflow.operators.joins import split_by_keys


def month_number(date: str) -> Column:
    """Months from year 0 to the month of column ``date``."""
    return F.year(date) * 12 + F.month(date) - 1


def month_digests(df: DataFrame, date: str, columns: Sequence[str]) -> DataFrame:
    """Per month of ``date``, its rows and two sums of row hashes, which no order of the rows
    changes.  Rows are hashed with their nulls' places, and summed before they are shuffled."""
    # Spark's hash skips nulls, so each value goes with whether it is one.
    values = [v for c in columns for v in (F.col(c), F.col(c).isNull())]
    sums = [F.sum(F.xxhash64(F.lit(i), *values).cast("decimal(20,0)")) for i in range(2)]
    return df.groupBy(month_number(date).alias("month")).agg(F.struct(F.count("*"), *sums).alias("digest"))


def differing_months(left: DataFrame, right: DataFrame, date: str) -> list[int | None]:
    """Numbers of the months in which some whole row occurs a different number of times on
    either side; None stands for rows without a date.  The list holds one entry a month."""
    a = month_digests(left, date, left.columns)
    b = month_digests(right, date, left.columns).toDF("other_month", "other_digest")
    both = a.join(b, F.col("month").eqNullSafe(F.col("other_month")), "full_outer")
    differ = both.where(~F.col("digest").eqNullSafe(F.col("other_digest")))
    return [r[0] for r in differ.select(F.coalesce("month", "other_month")).collect()]


def in_months(date: str, months: Iterable[int | None]) -> Column:
    """Whether column ``date`` lies in one of the numbered ``months``.  Neighbouring months
    make one range of dates, a filter that reaches the scan."""
    months = set(months)
    found = F.col(date).isNull() if None in months else F.lit(False)
    known = sorted(m for m in months if m is not None)
    starts = [m for m in known if m - 1 not in months]
    ends = [m + 1 for m in known if m + 1 not in months]
    first_day = lambda m: F.make_date(F.lit(m // 12), F.lit(m % 12 + 1), F.lit(1))
    for start, end in zip(starts, ends):
        found = found | ((F.col(date) >= first_day(start)) & (F.col(date) < first_day(end)))
    return found


def changed_rows(old: DataFrame, new: DataFrame, keys: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Rows of ``new`` that ``old`` lacks (``change`` is ``added``) or holds with other values
    (``changed``), with ``old``'s values of the columns ``keep`` as ``previous_<name>``.

    Both hold one row per key.  Nulls equal each other.  ``old`` is first cut to keys that
    ``new`` may hold, so a few new rows need no shuffle of a large table."""
    keys = list(keys)
    near, _ = split_by_keys(old, new, keys)
    was = near.select(*keys, F.struct(*new.columns).alias("was"))
    now = new.select(*keys, F.struct(*new.columns).alias("now"))
    differ = now.join(was, keys, "left").where(~F.col("now").eqNullSafe(F.col("was")))
    return differ.select("now.*", F.when(F.col("was").isNull(), "added").otherwise("changed").alias("change"),
                         *(F.col(f"was.{c}").alias(f"previous_{c}") for c in keep))
