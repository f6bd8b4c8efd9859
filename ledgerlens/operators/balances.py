"""Balance history: latest snapshots, period anchors, baselines, totals and returns.

Design
------
``balance_history`` is the big, skewed fact table (one account may hold a large share of
all rows).  Every per-account pick here is a ``groupBy('account_id')`` over conditional
``max``/``min`` of a ``struct(recorded_at, id, total_balance_usd)``: the struct orders by
time and breaks ties by id, and the aggregation runs partially on the map side, so each
task ships at most one row per account and period to the shuffle, however hot the
account.  A single scan therefore yields the latest snapshot, the day close and the month
and year openings together.

The period anchors are global: any account's rows, active or not, move them for
everyone.  They are resolved first, by probing narrow time ranges backwards, and applied
as literals, so the time ranges of the baseline periods reach the Parquet scan as pushed
filters.

A snapshot with a NULL ``recorded_at`` counts as the newest for "latest" picks and
belongs to no calendar period.  Rows later than ``as_of`` are ignored throughout.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.columns import UTC, as_utc, ts_lit

TOTAL = T.DecimalType(25, 2)
SNAPSHOT_FIELDS = ("recorded_at", "id", "total_balance_usd")


@dataclasses.dataclass(frozen=True)
class PeriodAnchors:
    """The global baseline periods at ``as_of``: a day (or none), a month and a year."""

    as_of: dt.datetime
    day: dt.date | None
    month: dt.date
    year: dt.date

    def day_range(self) -> tuple[dt.datetime, dt.datetime] | None:
        if self.day is None:
            return None
        start = as_utc(self.day)
        return start, start + dt.timedelta(days=1)

    def month_range(self) -> tuple[dt.datetime, dt.datetime]:
        start = as_utc(self.month)
        return start, as_utc(_add_months(self.month, 1))

    def year_range(self) -> tuple[dt.datetime, dt.datetime]:
        start = as_utc(self.year)
        return start, as_utc(dt.date(self.year.year + 1, 1, 1))


def _add_months(day: dt.date, months: int) -> dt.date:
    index = day.year * 12 + (day.month - 1) + months
    return dt.date(index // 12, index % 12 + 1, 1)


def _period_starts(as_of: dt.datetime) -> tuple[dt.datetime, dt.datetime, dt.datetime]:
    day_start = dt.datetime(as_of.year, as_of.month, as_of.day, tzinfo=UTC)
    month_start = dt.datetime(as_of.year, as_of.month, 1, tzinfo=UTC)
    year_start = dt.datetime(as_of.year, 1, 1, tzinfo=UTC)
    return day_start, month_start, year_start


def until(balances: DataFrame, as_of) -> DataFrame:
    """Snapshots visible at ``as_of``: not later than it, NULL times included."""
    ts = F.col("recorded_at")
    return balances.where((ts <= ts_lit(as_of)) | ts.isNull())


def period_anchors(balances: DataFrame, as_of) -> DataFrame:
    """One row: ``day_anchor``, ``month_anchor`` and ``year_anchor`` at ``as_of``.

    Uses every snapshot with a time not later than ``as_of``, of any account.

    * day: the latest UTC date with a snapshot before the start of ``as_of``'s day; NULL
      when there is none.
    * month: the month before ``as_of``'s month when any snapshot predates ``as_of``'s
      month, else ``as_of``'s month.  Empty months are not skipped.
    * year: the latest year before ``as_of``'s year with a snapshot, else ``as_of``'s year.
    """
    as_of = as_utc(as_of)
    day_start, month_start, year_start = _period_starts(as_of)
    previous_month = _add_months(month_start.date(), -1)
    ts = F.col("recorded_at")
    bounds = balances.where(ts <= ts_lit(as_of)).agg(
        F.max(F.when(ts < ts_lit(day_start), ts)).alias("before_day"),
        F.min(ts).alias("first_seen"),
        F.max(F.when(ts < ts_lit(year_start), ts)).alias("before_year"),
    )
    return bounds.select(
        F.to_date("before_day").alias("day_anchor"),
        F.when(F.col("first_seen") < ts_lit(month_start), F.lit(previous_month))
        .otherwise(F.lit(month_start.date()))
        .alias("month_anchor"),
        F.coalesce(F.trunc(F.to_date("before_year"), "year"), F.lit(year_start.date())).alias("year_anchor"),
    )


def resolve_anchors(balances: DataFrame, as_of) -> PeriodAnchors:
    """The anchors of :func:`period_anchors`, found by probing backwards in time.

    Each anchor is "the latest period with data before a bound", so instead of one
    aggregate over the whole time column, narrow time ranges are probed first: the day
    before ``as_of``'s day, then the month before it, and only then everything older.
    The month and year anchors only need to know whether any row exists before a bound,
    which ``isEmpty`` answers from the first matching row.  Every probe is a pushed range
    filter, so on a time-partitioned or time-sorted table the usual case reads one day of
    one column.  All bounds are at or before ``as_of``, so later rows never count.
    """
    as_of = as_utc(as_of)
    day_start, month_start, year_start = _period_starts(as_of)
    ts = F.col("recorded_at")

    def latest_day_before(hi: dt.datetime, lo: dt.datetime | None) -> dt.date | None:
        rows = balances.where(ts < ts_lit(hi))
        if lo is not None:
            rows = rows.where(ts >= ts_lit(lo))
        # the UTC date is taken in Spark, not from a driver-side datetime
        return rows.agg(F.to_date(F.max(ts)).alias("day")).first()["day"]

    def any_between(lo: dt.datetime | None, hi: dt.datetime) -> bool:
        rows = balances.where(ts < ts_lit(hi))
        if lo is not None:
            rows = rows.where(ts >= ts_lit(lo))
        return not rows.select(ts).isEmpty()

    day = None
    for lo in (day_start - dt.timedelta(days=1), day_start - dt.timedelta(days=32), None):
        day = latest_day_before(day_start, lo)
        if day is not None:
            break
    month = _add_months(month_start.date(), -1) if any_between(None, month_start) else month_start.date()
    previous_year = dt.datetime(year_start.year - 1, 1, 1, tzinfo=UTC)
    if any_between(previous_year, year_start):
        year = previous_year.date()
    else:
        older = latest_day_before(previous_year, None)
        year = dt.date(older.year, 1, 1) if older is not None else year_start.date()
    return PeriodAnchors(as_of=as_of, day=day, month=month, year=year)


def _snapshot() -> Column:
    return F.struct(*[F.col(name) for name in SNAPSHOT_FIELDS])


def _within(bounds: tuple[dt.datetime, dt.datetime]) -> Column:
    ts = F.col("recorded_at")
    return (ts >= ts_lit(bounds[0])) & (ts < ts_lit(bounds[1]))


def account_marks(
    balances: DataFrame,
    anchors: PeriodAnchors,
    latest: bool = True,
    day: bool = True,
    month: bool = True,
    year: bool = True,
) -> DataFrame:
    """Per account, the requested picks as ``struct(recorded_at, id, total_balance_usd)``.

    * ``latest``: the newest snapshot (NULL time newest; ties by larger id).
    * ``day_close``: the last snapshot on the anchor day (ties by larger id).
    * ``month_open`` / ``year_open``: the first snapshot in the anchor month / year
      (ties by smaller id).

    All picks come out of one partial-then-final aggregation keyed by account.
    """
    ts = F.col("recorded_at")
    rows = until(balances, anchors.as_of)
    ranges = []
    aggs = []
    if latest:
        aggs.append(
            F.max(F.struct(ts.isNull().alias("undated"), *[F.col(n) for n in SNAPSHOT_FIELDS]))
            .alias("latest")
        )
    if day:
        bounds = anchors.day_range()
        if bounds is None:
            aggs.append(F.lit(None).cast(_snapshot_type(balances)).alias("day_close"))
        else:
            ranges.append(bounds)
            aggs.append(F.max(F.when(_within(bounds), _snapshot())).alias("day_close"))
    if month:
        ranges.append(anchors.month_range())
        aggs.append(F.min(F.when(_within(anchors.month_range()), _snapshot())).alias("month_open"))
    if year:
        ranges.append(anchors.year_range())
        aggs.append(F.min(F.when(_within(anchors.year_range()), _snapshot())).alias("year_open"))
    if not latest:
        if not ranges:
            rows = rows.where(F.lit(False))
        else:
            condition = _within(ranges[0])
            for bounds in ranges[1:]:
                condition = condition | _within(bounds)
            rows = rows.where(condition)
    marks = rows.groupBy("account_id").agg(*aggs)
    if latest:
        marks = marks.withColumn(
            "latest", F.struct(*[F.col("latest").getField(n).alias(n) for n in SNAPSHOT_FIELDS])
        )
    return marks


def _snapshot_type(balances: DataFrame) -> T.StructType:
    fields = {f.name: f for f in balances.schema.fields}
    return T.StructType([T.StructField(n, fields[n].dataType, True) for n in SNAPSHOT_FIELDS])


def active_accounts_of(accounts: DataFrame) -> DataFrame:
    """``account_id``, ``user_id``, ``account_name`` of accounts active now (NULL is not active)."""
    return accounts.where(F.col("is_active")).select(
        F.col("id").alias("account_id"), "user_id", F.col("name").alias("account_name")
    )


def _per_user(users: DataFrame, accounts: DataFrame, marks: DataFrame, picks: dict[str, str]) -> DataFrame:
    """Sum each pick's balance over a user's active accounts; every user gets a row, 0 default."""
    owned = marks.join(active_accounts_of(accounts).select("account_id", "user_id"), "account_id")
    sums = owned.groupBy("user_id").agg(
        *[F.sum(F.col(pick).getField("total_balance_usd")).alias(out) for pick, out in picks.items()]
    )
    zero = F.lit(0).cast(TOTAL)
    return (
        users.select(F.col("id").alias("user_id"))
        .join(sums, "user_id", "left")
        .select("user_id", *[F.coalesce(F.col(out), zero).cast(TOTAL).alias(out) for out in picks.values()])
    )


def latest_per_account(balances: DataFrame, as_of) -> DataFrame:
    """The newest snapshot per account at ``as_of`` (NULL time newest; ties by larger id).

    A top-1 ``row_number`` filter: Spark keeps one row per account in each task before
    the shuffle (``WindowGroupLimit``), which measured faster than the struct aggregate
    when only this one pick is needed.
    """
    newest = Window.partitionBy("account_id").orderBy(F.col("recorded_at").desc_nulls_first(), F.col("id").desc())
    return (
        until(balances, as_of)
        .withColumn("__rank", F.row_number().over(newest))
        .where(F.col("__rank") == 1)
        .select("id", "account_id", "total_balance_usd", "recorded_at")
    )


def latest_balances(balances: DataFrame, as_of) -> DataFrame:
    """The newest snapshot of every account, active or not, at ``as_of``."""
    return latest_per_account(balances, as_of)


def total_balance(users: DataFrame, accounts: DataFrame, balances: DataFrame, as_of) -> DataFrame:
    """Per user, the sum of every active account's latest snapshot, however old."""
    latest = latest_per_account(balances, as_of).select(
        "account_id", F.struct("recorded_at", "id", "total_balance_usd").alias("latest")
    )
    return _per_user(users, accounts, latest, {"latest": "total_balance_usd"})


def _labelled(marks: DataFrame, accounts: DataFrame, pick: str) -> DataFrame:
    return (
        marks.where(F.col(pick).isNotNull())
        .join(active_accounts_of(accounts), "account_id")
        .select(
            "account_id",
            "account_name",
            "user_id",
            F.col(pick).getField("total_balance_usd").alias("total_balance_usd"),
            F.col(pick).getField("recorded_at").alias("recorded_at"),
        )
    )


def day_close(balances: DataFrame, accounts: DataFrame, as_of, anchors: PeriodAnchors | None = None) -> DataFrame:
    """Last snapshot of each active account on the anchor day, ordered by user and name."""
    anchors = anchors or resolve_anchors(balances, as_of)
    marks = account_marks(balances, anchors, latest=False, day=True, month=False, year=False)
    return _labelled(marks, accounts, "day_close").orderBy("user_id", "account_name")


def month_open(balances: DataFrame, accounts: DataFrame, as_of, anchors: PeriodAnchors | None = None) -> DataFrame:
    """First snapshot of each active account in the anchor month."""
    anchors = anchors or resolve_anchors(balances, as_of)
    marks = account_marks(balances, anchors, latest=False, day=False, month=True, year=False)
    return _labelled(marks, accounts, "month_open")


def year_open(balances: DataFrame, accounts: DataFrame, as_of, anchors: PeriodAnchors | None = None) -> DataFrame:
    """First snapshot of each active account in the anchor year."""
    anchors = anchors or resolve_anchors(balances, as_of)
    marks = account_marks(balances, anchors, latest=False, day=False, month=False, year=True)
    return _labelled(marks, accounts, "year_open")


def _baseline(users, accounts, balances, as_of, pick: str, anchors: PeriodAnchors | None) -> DataFrame:
    anchors = anchors or resolve_anchors(balances, as_of)
    flags = {"day": pick == "day_close", "month": pick == "month_open", "year": pick == "year_open"}
    marks = account_marks(balances, anchors, latest=False, **flags)
    return _per_user(users, accounts, marks, {pick: "total_balance_usd"})


def day_baseline(users, accounts, balances, as_of, anchors: PeriodAnchors | None = None) -> DataFrame:
    """Per user, the sum of active accounts' closing snapshots on the anchor day."""
    return _baseline(users, accounts, balances, as_of, "day_close", anchors)


def month_baseline(users, accounts, balances, as_of, anchors: PeriodAnchors | None = None) -> DataFrame:
    """Per user, the sum of active accounts' first snapshots in the anchor month."""
    return _baseline(users, accounts, balances, as_of, "month_open", anchors)


def year_baseline(users, accounts, balances, as_of, anchors: PeriodAnchors | None = None) -> DataFrame:
    """Per user, the sum of active accounts' first snapshots in the anchor year."""
    return _baseline(users, accounts, balances, as_of, "year_open", anchors)


def period_returns(
    users: DataFrame,
    accounts: DataFrame,
    balances: DataFrame,
    as_of,
    current: DataFrame | None = None,
    anchors: PeriodAnchors | None = None,
) -> DataFrame:
    """Every user's total balance and daily, monthly and yearly dollar returns.

    Each return is the current total minus that period's baseline; a missing snapshot
    or anchor adds 0 to a baseline.  ``current`` (``user_id``, ``total_balance_usd``)
    replaces the stored total, for example with the live total from fresh valuations.
    One scan of ``balances`` feeds all four picks.
    """
    anchors = anchors or resolve_anchors(balances, as_of)
    return returns_from_marks(users, accounts, account_marks(balances, anchors, latest=current is None), current)


def returns_from_marks(users: DataFrame, accounts: DataFrame, marks: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """:func:`period_returns` from picks made earlier with :func:`account_marks`."""
    picks = {"day_close": "day_base", "month_open": "month_base", "year_open": "year_base"}
    if current is None:
        picks = {"latest": "total_balance_usd", **picks}
    sums = _per_user(users, accounts, marks, picks)
    if current is not None:
        sums = sums.join(
            current.select("user_id", F.col("total_balance_usd").cast(TOTAL).alias("total_balance_usd")),
            "user_id",
            "left",
        ).withColumn("total_balance_usd", F.coalesce("total_balance_usd", F.lit(0).cast(TOTAL)))
    total = F.col("total_balance_usd")
    return sums.select(
        "user_id",
        total.alias("total_balance_usd"),
        (total - F.col("day_base")).alias("daily_return"),
        (total - F.col("month_base")).alias("monthly_return"),
        (total - F.col("year_base")).alias("yearly_return"),
    )


def active_balances(balances: DataFrame, accounts: DataFrame) -> DataFrame:
    """Snapshots of accounts active now, with owner and account name.

    Deactivating an account hides all of its history; snapshots of unknown accounts are
    dropped.
    """
    return balances.join(active_accounts_of(accounts), "account_id").select(
        "id", "account_id", "user_id", "account_name", "total_balance_usd", "recorded_at"
    )


def recent_balances(balances: DataFrame, since, k: int) -> DataFrame:
    """The newest ``k`` snapshots per account with ``recorded_at >= since``, ranked from 1.

    The rank filter lets Spark limit each account to ``k`` rows per task before the
    shuffle, so a hot account does not pile up on one task.
    """
    ts = F.col("recorded_at")
    order = Window.partitionBy("account_id").orderBy(ts.desc(), F.col("id").desc())
    return (
        balances.where(ts >= ts_lit(since))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("id", "account_id", "total_balance_usd", "recorded_at", F.col("rank").cast("int"))
    )
