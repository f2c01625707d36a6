"""Time-based joins and first/last-day selections.

* ``horizon_join``: equi-join on the listing plus a day range (a band join).
  Spark plans it as a hash-partitioned equi-join with a residual filter, so the
  range costs nothing extra and never degenerates to a Cartesian product.
* ``latest_day_totals``: the as-of lookup "sum of the rows on the last day",
  done with two aggregations that reuse the join's partitioning on the
  listing key: no window sort and no extra shuffle.
* ``latest_rows`` / ``earliest_rows``: keep all rows tied on the last or first
  day (``rank``, never ``row_number``). The rank filter is planned as a
  partial group limit before the shuffle, so a hot key sends only its
  candidate rows.
* ``first_active_day``: the first calendar day of a validity interval by an equi-join,
  without writing out the interval's other days.
* ``active_interval_join``: closed validity intervals against a calendar of
  distinct days, by the numbers of the first and last day of each interval.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carlead import config
from carlead.functions.dates import shift_days


def horizon_join(
    cohort: DataFrame,
    events: DataFrame,
    days: int = config.HORIZON_DAYS,
    listing_key: str = "reference",
    event_key: str = "classified_ref",
) -> DataFrame:
    """Pair each cohort row with its events dated ``[date_snapshot, date_snapshot + days]``.

    Bag semantics: duplicate rows on either side multiply pairs. Cohort rows
    without an event in the horizon give no row. Extra event columns (such as
    ``kind``) are carried through.
    """
    left = cohort.select(listing_key, "date_snapshot")
    extra = [c for c in events.columns if c not in (event_key, "event_date", "toto")]
    condition = (
        (left[listing_key] == events[event_key])
        & (events["event_date"] >= left["date_snapshot"])
        & (events["event_date"] <= shift_days(left["date_snapshot"], days))
    )
    joined = left.join(events, condition, "inner")
    return joined.select(
        left[listing_key].alias(listing_key),
        left["date_snapshot"],
        events["event_date"],
        events["toto"],
        *[events[c] for c in extra],
    )


def latest_rows(pairs: DataFrame, keys: Sequence[str] = ("reference",), day: str = "event_date") -> DataFrame:
    """All rows on each key's greatest ``day``; ties are kept."""
    order = Window.partitionBy(*keys).orderBy(F.col(day).desc())
    return pairs.withColumn("_rank", F.rank().over(order)).where(F.col("_rank") == 1).drop("_rank")


def earliest_rows(df: DataFrame, keys: Sequence[str] = ("ccl_numero",), day: str = "date_snapshot") -> DataFrame:
    """All rows on each key's smallest ``day``; ties are kept."""
    order = Window.partitionBy(*keys).orderBy(F.col(day).asc())
    return df.withColumn("_rank", F.rank().over(order)).where(F.col("_rank") == 1).drop("_rank")


def latest_day_totals(
    pairs: DataFrame,
    keys: Sequence[str] = ("reference",),
    day: str = "event_date",
    value: str = "toto",
    output: str = "total",
) -> DataFrame:
    """Per key, the sum of ``value`` over the rows on the key's latest ``day``.

    First sum per (key, day), then take the sum of the greatest day. Both
    steps aggregate map-side and group on a superset of ``keys``, so they reuse
    the partitioning of the join that produced ``pairs``.
    """
    per_day = pairs.groupBy(*keys, day).agg(F.sum(value).alias("_day_total"))
    return per_day.groupBy(*keys).agg(F.max_by("_day_total", day).alias(output))


def active_interval_join(
    lines: DataFrame,
    calendar: DataFrame,
    start: str = "commande_date_de_debut",
    end: str = "commande_date_de_fin",
    day: str = "date_snapshot",
) -> DataFrame:
    """One row per line and calendar day inside the line's closed ``[start, end]``.

    A NULL bound, or an end before the start, matches no day. The calendar days are
    numbered. Every date of the calendar's range knows how many calendar days lie before
    it, so equi-joins on a line's bounds give its first and last number, and the days
    between are generated: a line is never compared with days outside its interval. The
    tables of dates are bounded by the length of the range, not by the data, and broadcast.
    """
    known = calendar.where(F.col(day).isNotNull()).select(day).distinct()
    numbered = known.withColumn("_number", F.row_number().over(Window.orderBy(day)))
    first, last = known.agg(F.min(day), F.max(day)).first()
    # Each date up to the next calendar day has the number of the latest calendar day.
    until = F.date_sub(F.coalesce(F.lead(day).over(Window.orderBy(day)), F.date_add(day, 1)), 1)
    dates = numbered.withColumn("_until", until).select("_number", F.explode(F.sequence(day, "_until")).alias("_date"), day)
    opening = dates.select(F.col("_date").alias("_from"), F.when(F.col("_date") == F.col(day), F.col("_number")).otherwise(F.col("_number") + 1).alias("_low"))
    closing = dates.select(F.col("_date").alias("_to"), F.col("_number").alias("_high"))
    within = lines.where((F.col(start) <= F.lit(last)) & (F.col(end) >= F.lit(first)))
    ranged = (
        within.withColumns({"_start": F.greatest(F.col(start), F.lit(first)), "_end": F.least(F.col(end), F.lit(last))})
        .join(F.broadcast(opening), F.col("_start") == F.col("_from"))
        .join(F.broadcast(closing), F.col("_end") == F.col("_to"))
        .where("_low <= _high")
    )
    each = ranged.withColumn("_at", F.explode(F.sequence("_low", "_high")))
    return each.join(F.broadcast(numbered), F.col("_at") == F.col("_number")).select(*lines.columns, day)


def first_active_day(
    lines: DataFrame,
    calendar: DataFrame,
    start: str = "commande_date_de_debut",
    end: str = "commande_date_de_fin",
    day: str = "date_snapshot",
) -> DataFrame:
    """Each line once, on the first calendar day inside its closed ``[start, end]``.

    Lines without such a day, or with a NULL bound, are left out. On the first
    active day of any group of lines, the lines found here are all that are
    active: a line that is active on it cannot have an earlier day of its own.

    Every date up to the last calendar day is mapped to the next calendar day,
    so the lines need an equi-join with a table bounded by the date range.
    """
    first = calendar.agg(F.min(day)).scalar()
    known_days = calendar.where(F.col(day).isNotNull())
    opening = F.date_add(F.lag(day).over(Window.orderBy(day)), 1)
    days = known_days.select(day, opening.alias("_opening")).withColumn(
        "_opening", F.explode(F.sequence(F.coalesce("_opening", day), F.col(day)))
    )
    known = lines.where(F.col(start).isNotNull()).withColumn("_from", F.greatest(F.col(start), first))
    joined = known.join(F.broadcast(days), (F.col("_from") == F.col("_opening")) & (F.col(day) <= F.col(end)))
    return joined.drop("_from", "_opening")
