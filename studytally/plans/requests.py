"""Reports for saved report requests: each request's filters over its learner's log.

A request names a learner, a report date and the page's filters (a guarded
date range, include lists and exclude lists).  Two shapes of the log serve the
requests:

* For reports that list entries (listing, time points) the raw rows of the
  learner are joined to the request and filtered.
* For reports that aggregate, the log is first compacted to one row per
  learner, day, hour, known-time flag, activity and tag, with the entry count
  and minute sum.  Every filter and report rule depends only on those parts of
  an entry, so requests join this much smaller table instead of raw rows.
  Each compacted row carries a representative timestamp with the same day,
  hour and known-time flag, so the ordinary report operators run on it.

Most learners have few requests and a short log.  Their requests meet their
rows in one join on the learner, which moves each row once.  Only for busy
learners, whose requests times rows are too many for one task, are rows
repeated under more join keys or added up over blocks of days.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studytally.functions.labels import clock_label, to_hours
from studytally.functions.timeparts import after_cutoff, is_unknown_time, midnight, minute_of_day
from studytally.operators import buckets, calendar, cumulative, daily, hierarchy
from studytally.operators._common import day_range, spread
from studytally.operators.date_blocks import block_sums, blocks_of_span, everything
from studytally.operators.filters import drop_special
from studytally.operators.ranking import number_newest_first
from studytally.operators.summary import PAGE_WINDOWS, per_day

REQUEST = ("request_id",)
# Request key plus its report date, for operators that build calendars up to it.
REQUEST_AS_OF = ("request_id", "as_of")
_LISTS = ("include_activities", "include_tags", "exclude_activities", "exclude_tags")


def last_days(log: DataFrame) -> DataFrame:
    """Date of each learner's largest non-null timestamp."""
    return log.groupBy("user_id").agg(F.max(F.to_date("ts")).alias("last_day"))


def request_scopes(requests: DataFrame, last: DataFrame) -> DataFrame:
    """One row per request with its resolved filter settings.

    ``last`` gives each learner's ``last_day`` (and ``last_ts``, kept when present).  ``applied`` says whether the
    guarded date range takes effect: the range must span more than one date
    and its end, midnight after ``date_max``, must not pass the learner's last
    timestamp -- which holds exactly when ``date_max + 1`` is at most the date
    of that timestamp.  Null lists become empty.
    """
    reaches = F.coalesce(F.date_add("date_max", 1) <= F.col("last_day"), F.lit(False))
    passthrough = [c for c in ("last_ts",) if c in last.columns]
    return requests.join(last, "user_id", "left").select(
        "request_id",
        "user_id",
        "as_of",
        "date_min",
        "date_max",
        *passthrough,
        ((F.col("date_min") != F.col("date_max")) & reaches).alias("applied"),
        *_chosen_lists(),
    )


def _chosen_lists() -> list[Column]:
    """The include and exclude lists of a request, null as empty."""
    empty = F.array().cast("array<string>")
    return [F.coalesce(F.col(c), empty).alias(c) for c in _LISTS]


def _listed(values: str, value: str) -> Column:
    return F.coalesce(F.array_contains(F.col(values), F.col(value)), F.lit(False))


def _lists_keep() -> Column:
    include = (
        ((F.size("include_activities") == 0) | _listed("include_activities", "activity"))
        & ((F.size("include_tags") == 0) | _listed("include_tags", "tag"))
    )
    return include & ~_listed("exclude_activities", "activity") & ~_listed("exclude_tags", "tag")


#: Most pairs of a request and a row that one learner's join in a single task may try.
MOST_PAIRS = 2_000_000


def _by_load(requests: DataFrame, log: DataFrame) -> tuple[tuple[DataFrame, DataFrame], tuple[DataFrame, DataFrame]]:
    """Requests and log of the ordinary learners, and those of the busy ones.

    A busy learner has more than ``MOST_PAIRS`` pairs of a request and a row, so either thousands of rows or
    thousands of requests. The list of them is thus far smaller than either table and is broadcast.
    """
    rows = log.groupBy("user_id").agg(F.count("*").alias("rows"))
    asked = requests.groupBy("user_id").agg(F.count("*").alias("asked"))
    busy = F.broadcast(rows.join(asked, "user_id").where(F.col("rows") * F.col("asked") > MOST_PAIRS).select("user_id"))
    ordinary, heavy = ((requests.join(busy, "user_id", how), log.join(busy, "user_id", how)) for how in ("left_anti", "left_semi"))
    return ordinary, heavy


def _join_learners(scopes: DataFrame, rows: DataFrame) -> DataFrame:
    """Each request with all rows of its learner, who must not be a busy one; the result lies partitioned by learner."""
    return spread(rows, ("user_id",)).join(scopes, "user_id")


# Join keys standing for "every date": numbers below that of any date. Requests
# without a date range carry all of them, and every row carries one besides the
# number of its own date, so a large learner's rows are spread over them.
_ALL_DAYS = -(2**31)
_SPREAD = 32
# Parts of the sums of one block of days.
_LANES = 32


def _join_in_scope(scopes: DataFrame, table: DataFrame, day: str) -> DataFrame:
    """Pair each request with its learner's rows that can pass the date step.

    A request whose date range applies carries one join key per date from
    ``date_min`` to ``date_max + 1``; a request without a range carries the
    keys meaning "every date".  Each row of ``table`` carries its own date and
    one of the every-date keys.  One equi-join on (learner, key) then forms only
    pairs that can pass, spreads a large learner's pairs over its dates, and
    reads and shuffles ``table`` once.  The caller still applies the exact
    bounds.
    """
    everything = F.sequence(F.lit(_ALL_DAYS), F.lit(_ALL_DAYS + _SPREAD - 1))
    request_keys = F.when(
        F.col("applied"), F.transform(day_range(F.col("date_min"), F.date_add("date_max", 1)), F.unix_date)
    ).otherwise(everything)
    lane = F.pmod(F.hash("ts", "activity", "tag"), F.lit(_SPREAD))
    row_keys = F.array(F.unix_date(F.col(day)), F.lit(_ALL_DAYS) + lane)
    # Both sides are dealt explicitly: whichever side the runtime plan
    # broadcasts, the join's output is then produced by many tasks, even when
    # both tables are small or one learner has many requests.
    on = ("user_id", "_jk")
    left = scopes.withColumn("_jk", F.explode(request_keys))
    right = table.withColumn("_jk", F.explode(row_keys))
    return spread(left, on).join(spread(right, on), list(on)).drop("_jk")


def kept_rows(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Each request's kept log rows: guarded date range, then include and exclude lists."""
    ordinary, busy = _by_load(requests, log.drop("logged_at"))
    joined = _join_in_scope(request_scopes(busy[0], last_days(busy[1])), busy[1].withColumn("_day", F.to_date("ts")), "_day")
    return _kept_directly(*ordinary).unionByName(_kept_of_rows(joined))


def _kept_directly(requests: DataFrame, log: DataFrame) -> DataFrame:
    """The kept rows of ordinary learners' requests."""
    return _kept_of_rows(_join_learners(request_scopes(requests, last_days(log)), log))


def _in_range() -> Column:
    """Whether a request's date range, if it applies, holds the row beside it."""
    return ~F.col("applied") | ((F.col("ts") >= midnight(F.col("date_min"))) & (F.col("ts") <= midnight(F.date_add("date_max", 1))))


def _kept_of_rows(joined: DataFrame) -> DataFrame:
    return joined.filter(_in_range() & _lists_keep()).select(
        "request_id", "user_id", "as_of", "ts", "activity", "minutes", "tag", "comment"
    )


def then_and_now(requests: DataFrame, log: DataFrame) -> DataFrame:
    """What each request's filters kept of the rows logged by ``requested_at``, and what they keep of all rows.

    A learner's days, each with the time its first row was logged, tell whether the date range applied;
    they are one short list per learner. A range that applied then applies now too.
    """
    days = log.where(F.col("ts").isNotNull()).groupBy("user_id", F.to_date("ts").alias("day")).agg(F.min("logged_at").alias("seen"))
    listed = days.groupBy("user_id").agg(F.collect_list(F.struct("day", "seen")).alias("days"))
    wide, asked = F.col("date_min") != F.col("date_max"), F.col("requested_at")
    past_end = F.filter("days", lambda d: d["day"] > F.col("date_max"))
    scopes = requests.join(listed, "user_id", "left").select(
        "request_id", "user_id", "requested_at", "date_min", "date_max",
        (wide & F.coalesce(F.exists(past_end, lambda d: d["seen"] <= asked), F.lit(False))).alias("applied"),
        (wide & F.coalesce(F.size(past_end) > 0, F.lit(False))).alias("range_now"),
        *_chosen_lists(),
    )
    ordinary, busy = _by_load(scopes, log.drop("comment"))
    rows = _join_learners(*ordinary).where(_lists_keep()).select("*", F.lit(1).alias("entries"), (F.col("logged_at") <= asked).alias("early"), F.lit(True).alias("late"))
    parts = (_counted(rows, ("user_id", "request_id")), *_seen_by_day(*busy))
    counts = reduce(DataFrame.unionByName, parts).groupBy("request_id").agg(*(F.sum(c).alias(c) for c in parts[0].columns[1:]))
    number = {c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts.columns[1:]}
    return scopes.join(counts, "request_id", "left").select(
        "request_id", "user_id", F.col("applied").alias("range_then"), number["entries_then"], number["minutes_then"],
        "range_now", number["entries_now"], number["minutes_now"],
    )


def _counted(met: DataFrame, placed: tuple[str, ...]) -> DataFrame:
    """Entries and minutes by request: of rows that are ``early`` if then's date range keeps them, of ``late`` ones if now's does."""
    in_range = F.coalesce((F.col("ts") >= midnight(F.col("date_min"))) & (F.col("ts") <= midnight(F.date_add("date_max", 1))), F.lit(False))
    sides = {"then": F.col("early") & (~F.col("applied") | in_range), "now": F.col("late") & (~F.col("range_now") | in_range)}
    sums = [F.sum(F.when(kept, F.col(c))).alias(f"{c}_{side}") for side, kept in sides.items() for c in ("entries", "minutes")]
    return met.groupBy(*placed).agg(*sums).select("request_id", *(f"{c}_{side}" for side in sides for c in ("entries", "minutes")))


def _seen_by_day(scopes: DataFrame, log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The counts for busy learners, in two parts that add up.

    Rows are added up by their day and the day they were logged. Only those logged on the day of a request are
    compared with its time one by one.
    """
    asked_on = F.to_date("requested_at")
    rows = _named_only(scopes, log).withColumn("seen", F.to_date("logged_at"))
    values = F.sum("entries").alias("entries"), F.sum("minutes").alias("minutes")
    cells = rows.withColumn("ts", _day_stamp()).groupBy("user_id", "ts", "seen", "activity", "tag").agg(F.count("*").alias("entries"), values[1])
    chosen, on = _numbered_lists(scopes), ("user_id", "lists")
    days = _join_parts(chosen, cells, ("user_id",)).where(_lists_keep()).groupBy(*on, "part", "ts", "seen").agg(*values).drop("part")
    whole = _join_parts(scopes.join(chosen, ["user_id", *_LISTS]).drop(*_LISTS), days, on).withColumns({"early": F.col("seen") < asked_on, "late": F.lit(True)})
    met = ("user_id", "seen")
    same_day = spread(rows, met).join(spread(scopes.withColumn("seen", asked_on), met), list(met)).where(_lists_keep())
    same_day = same_day.withColumns({"entries": F.lit(1), "early": F.col("logged_at") <= F.col("requested_at"), "late": F.lit(False)})
    return _counted(whole, ("request_id", *on, "part")), _counted(same_day, ("request_id", *met))


def compact_log(log: DataFrame, keys=("user_id",)) -> DataFrame:
    """One row per learner, day, hour, known-time flag, activity and tag.

    ``entries`` counts rows and ``minutes`` sums minutes (null when all are
    null).  ``ts`` is a representative timestamp: midnight for unknown-time
    rows, otherwise the hour plus one microsecond, so day, hour and the
    known-time flag read the same as on the original rows.
    """
    unknown = is_unknown_time("ts")
    cells = log.groupBy(
        *keys,
        F.to_date("ts").alias("day"),
        unknown.alias("unknown"),
        F.when(~unknown, F.hour("ts")).alias("hour"),
        "activity",
        "tag",
    ).agg(F.count("*").alias("entries"), F.sum("minutes").alias("minutes"))
    rep = F.when(
        F.col("unknown"),
        midnight(F.col("day")),
    ).otherwise(
        midnight(F.col("day")) + F.make_dt_interval(F.lit(0), F.col("hour"), F.lit(0), F.lit(0.000001))
    )
    return cells.withColumn("ts", rep)


#: Most requests of a busy learner that meet the same sums in one task.
REQUESTS_PER_PART = 32
# The rows of a request lie together by ``user_id``, or by the first three of these; reports grouped by all of them move no row again.
PLACED = ("request_id", "user_id", "lists", "part", "as_of")


def _report(requests: DataFrame, log: DataFrame, report: Callable[[DataFrame], DataFrame], by: tuple[str, ...] = ()) -> DataFrame:
    """What ``report`` makes of each request's kept rows, for reports that tell days apart.

    It gets ``PLACED``, ``ts``, and ``sums``: a list of minutes by the columns ``by``. Those of ordinary learners are single
    rows; those of busy learners are added up by day and known-time flag, and ``ts`` has the same of both.
    """
    ordinary, busy = _by_load(requests, log.select("user_id", "ts", "activity", "minutes", "tag", F.lit(None).cast("string").alias("comment")))
    sums = F.array(F.struct(*by, "minutes")).alias("sums")
    single = _kept_directly(*ordinary).withColumns({"lists": F.lit(0), "part": F.lit(0)}).select(*PLACED, "ts", sums)
    return report(single).unionByName(report(_kept_days(*busy, by)))


def _kept_days(requests: DataFrame, log: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """The kept rows of busy learners' requests by day and known-time flag.

    Lists are applied once for all requests of a learner that have the same, and each request then picks its days.
    """
    scopes = request_scopes(requests, last_days(log))
    chosen = _numbered_lists(scopes)
    rows = (log if "activity" in by else _named_only(requests, log)).withColumn("ts", _day_stamp())
    cells = rows.groupBy("user_id", "ts", "activity", "tag").agg(F.sum("minutes").alias("minutes"))
    on = ("user_id", "lists")
    listed = _join_parts(chosen, cells, ("user_id",)).where(_lists_keep()).groupBy(*on, "part", "ts", *by).agg(F.sum("minutes").alias("minutes"))
    days = listed.groupBy(*on, "part", "ts").agg(F.collect_list(F.struct(*by, "minutes")).alias("sums")).drop("part")
    asked = scopes.join(chosen, ["user_id", *_LISTS]).drop(*_LISTS)
    return _join_parts(asked, days, on).where(_in_range()).select(*PLACED, "ts", "sums")


def _numbered_lists(scopes: DataFrame) -> DataFrame:
    """The different include and exclude lists of each learner's requests, numbered as ``lists``."""
    number = F.row_number().over(Window.partitionBy("user_id").orderBy(*_LISTS)).alias("lists")
    return scopes.select("user_id", *_LISTS).distinct().select("*", number)


def _day_stamp() -> Column:
    """``ts`` without its hour, for sums that do not tell hours apart: one microsecond after midnight stands for all known times."""
    known = midnight(F.to_date("ts")) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(0.000001))
    return F.when(is_unknown_time("ts"), F.col("ts")).otherwise(known)


def _join_parts(asked: DataFrame, rows: DataFrame, on: tuple[str, ...]) -> DataFrame:
    """Both tables joined by ``on``; the result lies partitioned by that and ``part``.

    What is asked of the same rows is dealt over as many parts as it needs, and the rows are repeated for each part. So all
    rows of a request meet in one task, and what is moved grows with the rows and not with the pairs.
    """
    parts = F.ceil(F.count("*") / REQUESTS_PER_PART).cast("int")
    several = F.broadcast(asked.groupBy(*on).agg(parts.alias("parts")).where("parts > 1"))
    count = F.coalesce("parts", F.lit(1))
    dealt = asked.withColumn("_deal", F.hash(*asked.columns)).join(several, list(on), "left").withColumn("part", F.pmod("_deal", count)).drop("parts", "_deal")
    repeated = rows.join(several, list(on), "left").withColumn("part", F.explode(F.sequence(F.lit(0), count - 1))).drop("parts")
    # More tasks than usual, so that each adds up the reports of few parts at a time.
    tasks, keys = 4 * int(asked.sparkSession.conf.get("spark.sql.shuffle.partitions")), [*on, "part"]
    return repeated.repartition(tasks, *keys).join(dealt.repartition(tasks, *keys).hint("shuffle_hash"), keys)


def _named_only(requests: DataFrame, log: DataFrame) -> DataFrame:
    """The log with null for each activity and tag that no request of its learner lists: the lists treat both alike."""
    for column, lists in (("activity", ("include_activities", "exclude_activities")), ("tag", ("include_tags", "exclude_tags"))):
        named = F.explode(F.concat(*(F.coalesce(F.col(c), F.array().cast("array<string>")) for c in lists)))
        named = requests.select("user_id", named.alias(column)).distinct().withColumn("named", F.lit(True))
        log = log.join(F.broadcast(named), ["user_id", column], "left").withColumn(column, F.when(F.col("named"), F.col(column))).drop("named")
    return log


def _single_cells(rows: DataFrame) -> DataFrame:
    """Rows as cells of one entry each."""
    unknown = is_unknown_time("ts")
    return rows.select(
        "request_id", "user_id", "as_of", "ts", F.to_date("ts").alias("day"), unknown.alias("unknown"),
        F.when(~unknown, F.hour("ts")).alias("hour"), "activity", "tag", F.lit(1).cast("bigint").alias("entries"), "minutes",
    )


def _join_blocks(spans: DataFrame, log: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Each row of ``spans`` with its learner's sums by ``keys`` over its ``blocks``, as far as the lists keep them."""
    on = ("user_id", "block", "lane")
    sums = block_sums(compact_log(log), ("user_id", *keys), ("entries", "minutes"))
    # A block of many requests has its sums dealt over lanes, each of which meets all of the requests. An activity's
    # tags share a lane, so that reports by activity add them up before anything is moved again.
    sums = sums.withColumn("lane", F.pmod(F.hash("activity"), F.lit(_LANES)))
    # The few busy learners' requests come from one task or two; they are dealt evenly before they multiply.
    spans = spans.repartition(int(spans.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    asked = spans.select("*", F.explode("blocks").alias("block")).drop("blocks")
    asked = asked.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(_LANES - 1))))
    return spread(asked, on).join(spread(sums, on), list(on)).where(_lists_keep())


def _kept_blocks(requests: DataFrame, log: DataFrame, backs: tuple[int, ...] = ()) -> DataFrame:
    """The blocks of days that each request's date range keeps.

    They come once for the whole range (``back`` null), and once for every number of days in ``backs``: the part of
    the range after midnight so many days before the report date. ``midnight`` tells which entries of a block
    count: those at midnight, which stands for an unknown time (true), the others (false), or all (null).
    """
    last = log.groupBy("user_id").agg(F.max("ts").alias("last_ts"), F.max(F.to_date("ts")).alias("last_day"))
    # A request without a date range has no ``begin`` and no ``after``; comparisons below skip them.
    begin, after = (F.when(F.col("applied"), day) for day in (F.col("date_min"), F.date_add("date_max", 1)))
    end = F.when(F.col("applied"), F.col("date_max")).otherwise(F.to_date("last_ts"))

    def span(back: int | None, first: Column, last: Column, midnight: bool | None) -> Column:
        fields = {"back": F.lit(back).cast("int"), "first": first, "last": last, "midnight": F.lit(midnight).cast("boolean")}
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    # The range ends at midnight after its last date.
    spans = [span(None, begin, end, None), span(None, F.greatest(begin, after), after, True)]
    for back in backs:
        cut, later = F.date_sub("as_of", back), F.date_sub("as_of", back - 1)
        spans.append(span(back, F.greatest(begin, later), end, None))
        spans.append(span(back, F.greatest(begin, cut), F.least(cut, end), False))
        spans.append(span(back, F.greatest(begin, after, later), after, True))
    each = request_scopes(requests, last).select("*", F.inline(F.array(*spans)))
    whole = ~F.col("applied") & F.col("back").isNull() & F.col("midnight").isNull()
    blocks = F.when(whole, everything()).otherwise(blocks_of_span(F.col("first"), F.col("last")))
    return each.withColumn("blocks", blocks).drop("first", "last")


def kept_sums(requests: DataFrame, log: DataFrame, keys: tuple[str, ...], backs: tuple[int, ...] = ()) -> DataFrame:
    """Each request's kept entries and minutes by ``keys``, for reports that do not tell days apart.

    ``keys`` hold ``unknown``, ``activity`` and ``tag``. Rows with ``back`` null make up the whole range; see
    :func:`_kept_blocks` for ``backs``.
    """
    ordinary, busy = _by_load(requests, log)
    return _sums_of_rows(*ordinary, keys, backs).unionByName(_sums_of_blocks(*busy, keys, backs))


def _sums_of_rows(requests: DataFrame, log: DataFrame, keys: tuple[str, ...], backs: tuple[int, ...]) -> DataFrame:
    """Sums for requests of ordinary learners: their rows already lie in one task, which adds them up."""
    rows = log.select("user_id", "ts", "activity", "minutes", "tag", F.lit(None).cast("string").alias("comment"))
    cells = _single_cells(_kept_directly(requests, rows))
    if backs:
        recent = F.array(*(F.when(after_cutoff("ts", F.col("as_of"), back), F.lit(back)) for back in backs))
        cells = cells.withColumn("back", F.explode(F.concat(F.array(F.lit(None).cast("int")), F.array_compact(recent))))
    else:
        cells = cells.withColumn("back", F.lit(None).cast("int"))
    sums = cells.groupBy("user_id", "request_id", *keys, "back").agg(
        F.sum("entries").alias("entries"), F.sum("minutes").alias("minutes"), F.min("day").alias("first_day")
    )
    return sums.drop("user_id")


def _sums_of_blocks(requests: DataFrame, log: DataFrame, keys: tuple[str, ...], backs: tuple[int, ...]) -> DataFrame:
    """Sums for requests of busy learners, from sums over blocks of days.

    A request without a date range reads one block, one with a range a few, however many days it spans.
    """
    counts = F.coalesce(F.col("midnight") == F.col("unknown"), F.lit(True))
    kept = _join_blocks(_kept_blocks(requests, log, backs), log, keys).where(counts)
    return kept.select("request_id", *keys, "back", "entries", "minutes", "first_day")


def previous_period(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Each request's minutes per activity in its dates, in as many days before them, and the change."""
    ordinary, busy = _by_load(requests, log)
    first, last = F.col("date_min"), F.col("date_max")
    before = F.date_sub(first, F.datediff(last, first) + 1)
    day = F.to_date("ts")
    scopes = ordinary[0].where(first <= last).select("request_id", "user_id", "date_min", "date_max", *_chosen_lists())
    rows = _join_learners(scopes, ordinary[1].select("user_id", "ts", "activity", "minutes", "tag")).where(day.between(before, last) & _lists_keep())
    direct = rows.select("user_id", "request_id", "activity", "minutes", (day >= first).alias("now"))
    return _compared(direct, "user_id").unionByName(_compared(_periods_of_blocks(*busy)))


def _periods_of_blocks(requests: DataFrame, log: DataFrame) -> DataFrame:
    first, last = F.col("date_min"), F.col("date_max")
    before = F.date_sub(first, F.datediff(last, first) + 1)
    periods = F.array(
        F.struct(blocks_of_span(first, last).alias("blocks"), F.lit(True).alias("now")),
        F.struct(blocks_of_span(before, F.date_sub(first, 1)).alias("blocks"), F.lit(False).alias("now")),
    )
    spans = requests.where(first <= last).select("request_id", "user_id", *_chosen_lists(), F.explode(periods).alias("period")).select("*", "period.*").drop("period")
    return _join_blocks(spans, log, ("activity", "tag"))


def _compared(kept: DataFrame, *partitioned: str) -> DataFrame:
    """Minutes of both periods side by side; ``partitioned`` names columns by which the rows of a request lie together."""
    now, then = (F.coalesce(F.sum(F.when(side, F.col("minutes"))), F.lit(0)).cast("bigint") for side in (F.col("now"), ~F.col("now")))
    sums = kept.where("activity IS NOT NULL").groupBy(*partitioned, "request_id", "activity").agg(now.alias("minutes"), then.alias("minutes_before"))
    return sums.drop(*partitioned).withColumn("change", F.col("minutes") - F.col("minutes_before"))


def filtered_listing(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Kept rows of each request, numbered newest first (null timestamps last)."""
    return listing_of_rows(kept_rows(requests, log))


def listing_of_rows(rows: DataFrame) -> DataFrame:
    """Kept raw rows numbered newest first within each request."""
    rows = rows.drop("as_of")
    numbered = number_newest_first(rows, REQUEST)
    return numbered.select("request_id", "user_id", "position", "ts", "activity", "minutes", "tag", "comment")


def filter_status(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Whether each request's date range took effect and how many rows it keeps."""
    last = log.groupBy("user_id").agg(F.max("ts").alias("last_ts"), F.max(F.to_date("ts")).alias("last_day"))
    kept = kept_sums(requests, log, ("unknown", "activity", "tag")).groupBy("request_id").agg(F.sum("entries").alias("_kept"))
    scopes = request_scopes(requests, last)
    return scopes.join(kept, "request_id", "left").select(
        "request_id",
        "user_id",
        "last_ts",
        F.col("applied").alias("date_filter_applied"),
        F.coalesce(F.col("_kept"), F.lit(0)).cast("bigint").alias("kept"),
        (F.coalesce(F.col("_kept"), F.lit(0)) == 0).alias("is_empty"),
    )


def request_summary(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Entries, total minutes and the three daily averages of each request's kept rows."""
    (w_back, _), (m_back, _) = PAGE_WINDOWS
    kept = kept_sums(requests, log, ("unknown", "activity", "tag"), (w_back, m_back))
    return _summary(kept, requests, F.col("back").isNull(), F.col("back") == w_back, F.col("back") == m_back)


def summary_of_cells(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """Request summaries from kept compacted rows; requests keeping nothing get zeros."""
    recent = (after_cutoff("ts", F.col("as_of"), back) for back, _ in PAGE_WINDOWS)
    return _summary(cells.withColumn("first_day", F.col("day")), requests, F.lit(True), *recent)


def _summary(kept: DataFrame, requests: DataFrame, whole: Column, week: Column, month: Column) -> DataFrame:
    """Summaries from sums of kept rows, of which ``whole``, ``week`` and ``month`` pick those of each number."""
    w_div, m_div = (days for _, days in PAGE_WINDOWS)
    agg = kept.groupBy("request_id").agg(
        F.sum(F.when(whole, F.col("entries"))).alias("_entries"),
        F.sum(F.when(whole, F.col("minutes"))).alias("_total"),
        F.sum(F.when(week, F.col("minutes"))).alias("_w"),
        F.sum(F.when(month, F.col("minutes"))).alias("_m"),
        # Earliest kept entry: its day, and whether that day has a midnight
        # (unknown-time) entry, which is then the earliest.  Plain date
        # minimums keep the aggregate hash-based.
        F.min(F.when(whole, F.col("first_day"))).alias("_first_day"),
        F.min(F.when(whole & F.col("unknown"), F.col("first_day"))).alias("_first_unknown_day"),
    )
    scopes = requests.select("request_id", "user_id", "as_of")
    j = scopes.join(agg, "request_id", "left")
    total = F.coalesce(F.col("_total"), F.lit(0)).cast("bigint")
    midnight_first = F.coalesce(F.col("_first_unknown_day") == F.col("_first_day"), F.lit(False))
    span = F.datediff("as_of", F.col("_first_day")) + F.when(midnight_first, 1).otherwise(0)
    return j.select(
        "request_id",
        "user_id",
        F.coalesce(F.col("_entries"), F.lit(0)).cast("bigint").alias("entries"),
        total.alias("total_minutes"),
        (F.coalesce(F.col("_w"), F.lit(0)) / F.lit(float(w_div))).alias("avg_7d"),
        (F.coalesce(F.col("_m"), F.lit(0)) / F.lit(float(m_div))).alias("avg_30d"),
        per_day(total, span).alias("avg_all"),
    )


def request_daily_trend(requests: DataFrame, log: DataFrame, horizon: int = 365, n: int = 7) -> DataFrame:
    """Dense daily minutes of each request's kept rows with an ``n``-day rolling mean."""
    return _report(requests, log, lambda rows: daily_trend_of_cells(_cells(rows), horizon, n, PLACED))


def _cells(rows: DataFrame) -> DataFrame:
    """The rows of :func:`_report` with one row for each of their sums."""
    return rows.select(*PLACED, "ts", F.inline("sums"))


def daily_trend_of_cells(cells: DataFrame, horizon: int = 365, n: int = 7, keys: tuple[str, ...] = REQUEST_AS_OF) -> DataFrame:
    """Per-request dense daily series with a rolling mean, from kept compacted rows."""
    days = daily.daily_totals(cells, keys)
    dense = daily.dense_days(days, F.col("as_of"), horizon, keys)
    return daily.rolling_average(dense, n, keys).select("request_id", "day", "minutes", "rolling_avg")


def request_hour_profile(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Entries, minutes and hours per hour of day and activity of each request's known-time rows."""
    return _hour_profile(kept_sums(requests, log.where(F.col("ts").isNotNull()), ("unknown", "hour", "activity", "tag")))


def hour_profile_of_cells(cells: DataFrame) -> DataFrame:
    """Per-request hour profile from kept compacted rows."""
    return _hour_profile(cells.filter(F.col("day").isNotNull()))


def _hour_profile(cells: DataFrame) -> DataFrame:
    return (
        cells.filter(~F.col("unknown") & F.col("activity").isNotNull())
        .groupBy("request_id", F.col("hour").cast("int").alias("hour"), "activity")
        .agg(F.sum("entries").alias("entries"), F.coalesce(F.sum("minutes"), F.lit(0)).cast("bigint").alias("minutes"))
        .withColumn("hours", to_hours("minutes"))
    )


def request_hierarchy(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Total, activity and tag minutes with shares; a request keeping nothing has a 0 total."""
    return hierarchy_of_cells(kept_sums(requests, log, ("unknown", "activity", "tag")), requests)


def hierarchy_of_cells(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """Per-request hierarchy with shares from kept compacted rows."""
    cells = drop_special(cells)
    leaves = cells.groupBy("request_id", "activity", "tag").agg(
        F.coalesce(F.sum("minutes"), F.lit(0)).alias("minutes")
    )
    tree = hierarchy.rollup_leaves(leaves, REQUEST)
    # Every request gets a total, 0 when it keeps nothing: zero totals for all
    # requests are merged into the small node table (reading the leaves again
    # to find the empty requests would recompute the request join).
    zero_totals = requests.select(
        "request_id",
        F.lit("total").alias("level"),
        F.lit(None).cast("string").alias("activity"),
        F.lit(None).cast("string").alias("tag"),
        F.lit(0).cast("bigint").alias("minutes"),
    )
    nodes = (
        tree.unionByName(zero_totals)
        .groupBy("request_id", "level", "activity", "tag")
        .agg(F.sum("minutes").cast("bigint").alias("minutes"))
    )
    return hierarchy.share_of_parent(nodes, REQUEST)


def request_bucket_reports(requests: DataFrame, log: DataFrame) -> DataFrame:
    """The three bucket charts of each request's kept rows, with its own report date."""
    def report(rows: DataFrame) -> DataFrame:
        days = rows.select(*PLACED, F.to_date("ts").alias("day"), "sums")
        return buckets.reports_of_days(days, F.col("as_of"), keys=PLACED).select("request_id", "period", "start_date", "activity", "minutes", "hours")

    return _report(requests, log, report, ("activity",))


def bucket_reports_of_cells(cells: DataFrame) -> DataFrame:
    """Per-request bucket charts from kept compacted rows."""
    out = buckets.bucket_reports(cells, F.col("as_of"), keys=REQUEST_AS_OF)
    return out.select("request_id", "period", "start_date", "activity", "minutes", "hours")


def request_cumulative_reports(requests: DataFrame, log: DataFrame) -> DataFrame:
    """The three cumulative charts of each request's kept rows, with its own report date."""
    return _report(requests, log, lambda rows: cumulative_reports_of_cells(_cells(rows), PLACED), ("activity", "tag"))


def cumulative_reports_of_cells(cells: DataFrame, keys: tuple[str, ...] = REQUEST_AS_OF) -> DataFrame:
    """Per-request cumulative charts from kept compacted rows."""
    out = cumulative.cumulative_reports(cells, F.col("as_of"), keys=keys, placed=keys == PLACED)
    return out.select("request_id", "n", "day", "activity", "minutes", "cum_minutes")


def request_heatmap(requests: DataFrame, log: DataFrame, lo: float = 0, hi: float = 200) -> DataFrame:
    """Calendar cells with intensity for each day the request's kept rows cover."""
    return _report(requests, log, lambda rows: heatmap_of_cells(_cells(rows), lo, hi, PLACED))


def heatmap_of_cells(cells: DataFrame, lo: float = 0, hi: float = 200, keys: tuple[str, ...] = REQUEST) -> DataFrame:
    """Per-request heatmap cells from kept compacted rows."""
    days = daily.daily_totals(cells, keys)
    cells = calendar.calendar_cells(days, lo, hi, keys)
    return cells.select("request_id", "day", "minutes", "week", "weekday", "intensity")


def request_time_points(requests: DataFrame, log: DataFrame) -> DataFrame:
    """One time-of-day point per kept entry with a known time."""
    return time_points_of_rows(kept_rows(requests, log))


def time_points_of_rows(rows: DataFrame) -> DataFrame:
    """Time-of-day points of kept raw rows."""
    known = rows.filter(F.col("ts").isNotNull() & ~is_unknown_time("ts"))
    return known.select(
        "request_id",
        "ts",
        minute_of_day("ts").cast("int").alias("minute_of_day"),
        clock_label("ts").alias("clock"),
        "minutes",
        "activity",
        F.coalesce(F.col("comment"), F.lit(" ")).alias("comment"),
    )


__all__ = [
    "compact_log",
    "filter_status",
    "filtered_listing",
    "empty_requests",
    "kept_rows",
    "request_bucket_reports",
    "request_cumulative_reports",
    "request_daily_trend",
    "request_heatmap",
    "request_hierarchy",
    "request_hour_profile",
    "last_days",
    "request_scopes",
    "request_summary",
    "request_time_points",
]


def page_cells(requests: DataFrame, listing: DataFrame) -> DataFrame:
    """Compacted kept rows of every request, from the page's materialised listing."""
    kept = listing.join(requests.select("request_id", "as_of"), "request_id")
    return compact_log(kept, ("request_id", "user_id", "as_of"))


def page_reports(requests: DataFrame, listing: DataFrame, cells: DataFrame) -> dict[str, DataFrame]:
    """Every report of the page except the listing, for each request.

    ``listing`` is the materialised output of :func:`listing_of_rows` (each
    request's kept rows, numbered) and ``cells`` the materialised output of
    :func:`page_cells`; the time points read the listing, every aggregate
    report reads the cells.
    """
    kept = listing.join(requests.select("request_id", "as_of"), "request_id")
    return {
        "summary": summary_of_cells(cells, requests),
        "daily_trend": daily_trend_of_cells(cells),
        "hour_profile": hour_profile_of_cells(cells),
        "hierarchy": hierarchy_of_cells(cells, requests),
        "bucket_reports": bucket_reports_of_cells(cells),
        "cumulative_reports": cumulative_reports_of_cells(cells),
        "heatmap": heatmap_of_cells(cells),
        "time_points": time_points_of_rows(kept),
    }


def empty_requests(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Requests whose filters keep no rows (the page stops there)."""
    kept = kept_sums(requests, log, ("unknown", "activity", "tag")).select("request_id").distinct()
    return requests.select("request_id", "user_id").join(kept, "request_id", "left_anti")
