"""Shared plan shapes: latest row per key, ranked top-k and a distributed global rank."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscan.session import work_root


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One whole row per key: the row with the greatest ``order`` tuple.

    Written as ``max_by(column, struct(order))`` aggregates rather than a ``row_number``
    window: they run partially before the shuffle, so a key that holds a large share of
    all rows is reduced to one row per map task instead of landing whole in one task.
    Each column has an aggregate of its own, so the optimizer drops those that a query
    doesn't use and the scan never reads them. All pick the same row, as rows that tie
    in ``order`` are copies. A NULL in an order column ranks below any value. The same
    plan runs on a stream as a stateful aggregate.
    """
    place = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    payload = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(*[F.max_by(c, place).alias(c) for c in payload]).select(*df.columns)


def latest_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The rows of :func:`latest_by`, for tables with long columns that the caller uses.

    An aggregate sorts what it reads, so here it reads only ``keys`` and ``order``. The other columns come
    from a second scan, whose rows pass by a hash table of the picked places without being sorted. They are
    dealt by key and ``order`` together, so the rows of a frequent key are spread out. ``df`` is read
    twice and can't be a stream.
    """
    place = [*keys, *order]
    row = F.struct(*place).alias("_row")
    latest = latest_by(df.select(*keys, row), keys, ["_row"]).select("_row")
    rows = df.select(row, *[c for c in df.columns if c not in place])
    found = rows.join(latest.hint("shuffle_hash"), "_row", "left_semi").dropDuplicates(["_row"])
    return found.select(*[F.col("_row")[c].alias(c) if c in place else F.col(c) for c in df.columns])


def value_before(rows: DataFrame, key: str, time: str, order: Sequence[Column | str], value: Column, name: str) -> DataFrame:
    """``rows`` with ``name``: the latest non-NULL ``value`` among the earlier rows of the same ``key``.

    Rows are earlier by ``time``, then ``order``. Each window covers one day of one key, and what
    held before that day comes from one aggregated row per day. So a key that holds
    a large share of all rows is spread over its days instead of landing in one task.
    """
    rows = rows.withColumn("_day", F.date_trunc("day", time))
    place = F.when(value.isNotNull(), F.struct(time, *order))
    days = rows.groupBy(key, "_day").agg(F.max_by(value, place).alias("_last"))
    earlier_days = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(key, "_day", F.last("_last", ignorenulls=True).over(earlier_days).alias("_carried"))
    same_day = Window.partitionBy(key, "_day").orderBy(time, *order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("_found", F.last(value, ignorenulls=True).over(same_day)).join(days, [key, "_day"])
            .withColumn(name, F.coalesce("_found", "_carried")).drop("_day", "_found", "_carried"))


def ranked_top(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank``.

    ``orderBy().limit(k)`` plans as a distributed top-k (each task keeps k rows), so
    only k rows per task move; the rank window then sees at most ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """A 1-based position of every row in a total ``order``, without a single-task window.

    The rows are range-partitioned and sorted, numbered inside each partition, and
    checkpointed so that partition boundaries are fixed; partition sizes (one row per
    partition, a proven small table) give each partition's offset.
    """
    work_root(df.sparkSession)
    low_bits = (1 << 33) - 1
    numbered = df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_rid"), 33)
    sizes = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    ranked = numbered.join(F.broadcast(offsets), part == F.col("_part"))
    position = F.col("_offset") + F.col("_rid").bitwiseAND(F.lit(low_bits)) + 1
    return ranked.withColumn(rank_col, position.cast("bigint")).drop("_rid", "_part", "_offset")


DEFAULT_NOW = datetime.datetime(2026, 1, 1, tzinfo=datetime.timezone.utc)


def time_after(df: DataFrame) -> datetime.datetime:
    """One second after the latest time in any timestamp column of ``df`` (or after 1970 began, if there is none)."""
    times = [F.max(F.unix_micros(f.name)) for f in df.schema.fields if f.dataType.typeName() == "timestamp"]
    latest = max((t for t in df.agg(*times).first() if t is not None), default=0) if times else 0
    return datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc) + datetime.timedelta(microseconds=latest + 1_000_000)


def as_utc(time: datetime.datetime) -> datetime.datetime:
    """``time`` with a time zone: UTC if it has none."""
    return time if time.tzinfo else time.replace(tzinfo=datetime.timezone.utc)


def now_literal(now: datetime.datetime | None = None) -> Column:
    """A timestamp literal for the run time; a naive value is taken as UTC."""
    return F.lit(as_utc(now or DEFAULT_NOW)).cast("timestamp")


def utc_month(time: Column | str) -> Column:
    """The first day of the calendar month of a timestamp in UTC, whatever the session's time zone."""
    days = F.floor(F.unix_micros(time) / F.lit(86_400_000_000))
    return F.trunc(F.date_from_unix_date(days.cast("int")), "month")


def rows_where(cond: Column, *cols: Column) -> Column:
    """A generator emitting ``cols`` once when ``cond`` holds and nothing otherwise.

    Used instead of ``where`` when the condition is an expensive expression (HTML
    regexes, JSON parsing): Catalyst pushes a deterministic filter below projections
    and repartitions, evaluating the expression twice and before the work is spread
    out; a generator's output is computed once, where it stands.
    """
    return F.inline(F.when(cond, F.array(F.struct(*cols))))
