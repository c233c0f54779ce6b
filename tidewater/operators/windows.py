"""Time and count windows over batch DataFrames.

Windows are computed from epoch milliseconds with integer arithmetic, so a
window is exact to the millisecond: tumbling and sliding windows start at
multiples of their slide, are half-open [start, end), and exist only once a
row falls in them.  A row of a sliding or cumulating window is expanded into
its few windows with ``explode``; the aggregate then has a map-side partial
step, so a hot key costs no more than any other.

Session windows and count windows depend on order within a key; they use the
blocked prefix scans of :mod:`tidewater.operators.scan` so that a hot key is
split over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.scan import (
    BLOCK, FIRST_BLOCK, ROWS_PER_BLOCK, Scan, arrival_scan, block_width, blocks_of, numeric_scan, prefix_scan,
)


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def ms_ts(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def tumbling_start(ts_ms: Column | str, size_ms: int) -> Column:
    """Start (epoch ms) of the tumbling window holding ``ts_ms``."""
    return F.floor(_c(ts_ms) / F.lit(size_ms)).cast("long") * F.lit(size_ms)


def with_tumbling(df: DataFrame, ts_ms: str, size_ms: int) -> DataFrame:
    start = tumbling_start(ts_ms, size_ms)
    return df.withColumns({"window_start": ms_ts(start), "window_end": ms_ts(start + F.lit(size_ms))})


def with_sliding(df: DataFrame, ts_ms: str, size_ms: int, slide_ms: int) -> DataFrame:
    """One row per (row, window) for windows [k*slide, k*slide + size) holding the row."""
    last = F.floor(F.col(ts_ms) / F.lit(slide_ms)).cast("long")
    first = F.floor((F.col(ts_ms) - F.lit(size_ms)) / F.lit(slide_ms)).cast("long") + 1
    k = F.explode(F.sequence(first, last)).alias("_k")
    out = df.select("*", k)
    start = F.col("_k") * F.lit(slide_ms)
    return out.withColumns({"window_start": ms_ts(start), "window_end": ms_ts(start + F.lit(size_ms))}).drop("_k")


def with_cumulating(df: DataFrame, ts_ms: str, step_ms: int, size_ms: int) -> DataFrame:
    """One row per (row, window) for windows [P, P + j*step), j = 1..size/step, whose end exceeds the row's time.

    P is the start of the row's period, floor(ts / size) * size.
    """
    period = F.floor(F.col(ts_ms) / F.lit(size_ms)).cast("long") * F.lit(size_ms)
    first_j = F.floor((F.col(ts_ms) - period) / F.lit(step_ms)).cast("long") + 1
    out = df.withColumn("_p", period).select("*", F.explode(F.sequence(first_j, F.lit(size_ms // step_ms).cast("long"))).alias("_j"))
    return out.withColumns({
        "window_start": ms_ts(F.col("_p")),
        "window_end": ms_ts(F.col("_p") + F.col("_j") * F.lit(step_ms)),
    }).drop("_p", "_j")


def count_and_total(value: str = "vc") -> list[Column]:
    """cnt = rows, total = SQL sum of the value as BIGINT."""
    return [F.count(F.lit(1)).alias("cnt"), F.sum(F.col(value).cast("long")).alias("total")]


def _expanded_counts(rows: DataFrame, keys: list[str], value: str, tasks: int | None) -> DataFrame:
    """Count and sum per window of rows that are in several windows each, in ``tasks`` tasks if given."""
    rows = rows.select(*keys, "window_start", "window_end", value)
    if tasks:
        rows = rows.repartition(tasks, *keys, "window_start")
    return rows.groupBy(*keys, "window_start", "window_end").agg(*count_and_total(value))


def tumbling_counts(df: DataFrame, keys: list[str], ts_ms: str, size_ms: int, value: str = "vc") -> DataFrame:
    w = with_tumbling(df, ts_ms, size_ms)
    return w.groupBy(*keys, "window_start", "window_end").agg(*count_and_total(value))


def sliding_counts(df: DataFrame, keys: list[str], ts_ms: str, size_ms: int, slide_ms: int,
                   value: str = "vc", tasks: int | None = None) -> DataFrame:
    return _expanded_counts(with_sliding(df, ts_ms, size_ms, slide_ms), keys, value, tasks)


def cumulating_counts(df: DataFrame, keys: list[str], ts_ms: str, step_ms: int, size_ms: int,
                      value: str = "vc", tasks: int | None = None) -> DataFrame:
    return _expanded_counts(with_cumulating(df, ts_ms, step_ms, size_ms), keys, value, tasks)


def window_rollup(df: DataFrame, key: str, ts_ms: str, size_ms: int, value: str = "vc") -> DataFrame:
    """Per tumbling window: one row per key value and one total row (key NULL, is_total true).

    ``rollup`` over (window, key) keeps the window in every grouping set; the
    grand-total set (no window) is dropped.
    """
    w = df.withColumn("_ws", tumbling_start(ts_ms, size_ms))
    g = (w.rollup("_ws", key)
         .agg(F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("cnt"),
              F.sum(F.col(value).cast("long")).alias("total")))
    g = g.where(F.col("_gid") < 3)
    return g.select(
        ms_ts(F.col("_ws")).alias("window_start"),
        ms_ts(F.col("_ws") + F.lit(size_ms)).alias("window_end"),
        F.col(key),
        (F.col("_gid") == 1).alias("is_total"),
        "cnt", "total",
    )


def session_starts(df: DataFrame, keys: list[str], start: str, reach: str, gap: int, tie: str = "seq",
                   rows_per_block: int = ROWS_PER_BLOCK, width: int | None = None,
                   earlier_max: dict[str, Column] | None = None, tasks: int | None = None) -> DataFrame:
    """Add ``_start``: the start of the session each row belongs to.

    Per key, rows sorted by (``start``, ``tie``); a row opens a new session
    when its start is more than ``gap`` beyond the largest ``reach`` of all
    earlier rows.  ``earlier_max`` adds columns holding the maximum of an
    expression over the key's earlier rows, computed in the same pass.

    One shuffle by (key, block of start): inside a block, a window finds the
    rows that open a session locally; one summary row per block (largest
    reach, latest local opening, block maxima) is carried over the earlier
    blocks of the key to decide which local openings survive and which
    session a block's first rows continue.  A hot key is split over its blocks.
    ``tasks`` is the number of tasks that share the blocks, if not the session's.
    """
    extra = earlier_max or {}
    width = width or block_width(df, F.col(start), rows_per_block)
    d = (df.withColumn(BLOCK, F.coalesce(blocks_of(F.col(start), width), F.lit(FIRST_BLOCK)))
         .repartition(*([tasks] if tasks else []), *keys, BLOCK))
    w = Window.partitionBy(*keys, BLOCK).orderBy(start, tie)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumns({"_lr": F.max(reach).over(before),
                       **{f"_l{name}": F.max(expr).over(before) for name, expr in extra.items()},
                       **{f"_v{name}": expr for name, expr in extra.items()}})
    d = d.withColumn("_lo", F.when(F.col("_lr").isNull() | (F.col(start) > F.col("_lr") + F.lit(gap)), F.col(start)))
    blocks = d.groupBy(*keys, BLOCK).agg(F.max(reach).alias("_m"), F.max("_lo").alias("_a"),
                                         *[F.max(f"_v{name}").alias(f"_b{name}") for name in extra])
    earlier = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumns({"_c": F.max("_m").over(earlier),
                                 **{f"_c{name}": F.max(f"_b{name}").over(earlier) for name in extra}})
    survives = F.col("_c").isNull() | (F.col("_a") > F.col("_c") + F.lit(gap))
    blocks = blocks.withColumn("_bo", F.when(F.col("_a").isNotNull() & survives, F.col("_a")))
    blocks = blocks.withColumn("_d", F.max("_bo").over(earlier)).select(
        *keys, BLOCK, "_c", "_d", *[f"_c{name}" for name in extra])
    rows = d.join(blocks, on=[*keys, BLOCK], how="inner")
    opens = F.when(F.col("_lo").isNotNull() & (F.col("_c").isNull() | (F.col(start) > F.col("_c") + F.lit(gap))),
                   F.col(start))
    rows = rows.withColumn("_open", opens)
    rows = rows.withColumns({
        "_start": F.greatest(F.col("_d"), F.max("_open").over(w.rowsBetween(Window.unboundedPreceding, 0))),
        **{name: F.greatest(F.col(f"_c{name}"), F.col(f"_l{name}")) for name in extra},
    })
    temp = ["_lr", "_lo", "_c", "_d", "_open", BLOCK,
            *[f"_{p}{name}" for name in extra for p in ("l", "v", "c")]]
    return rows.drop(*temp)


def sessions(df: DataFrame, keys: list[str], start: str, reach: str, gap_ms: int, value: str = "vc",
             tie: str = "seq", rows_per_block: int = ROWS_PER_BLOCK, width: int | None = None,
             tasks: int | None = None) -> DataFrame:
    """Per key, sessions [first start, largest reach + gap) of :func:`session_starts`, with count and sum.

    With reach = start this is a gap session; with reach = the row's own end
    and gap 0 it merges spans that overlap or touch.
    """
    rows = session_starts(df, keys, start, reach, gap_ms, tie, rows_per_block, width, tasks=tasks)
    return (rows.groupBy(*keys, "_start")
            .agg(F.max(reach).alias("_reach"), *count_and_total(value))
            .select(*keys, ms_ts(F.col("_start")).alias("window_start"),
                    ms_ts(F.col("_reach") + F.lit(gap_ms)).alias("window_end"), "cnt", "total"))


def gap_sessions(df: DataFrame, keys: list[str], ts_ms: str, gap_ms: int, value: str = "vc",
                 tie: str = "seq", rows_per_block: int = ROWS_PER_BLOCK, width: int | None = None,
                 tasks: int | None = None) -> DataFrame:
    """Per key, sessions that end after a gap of more than ``gap_ms`` in time: [first ts, last ts + gap)."""
    return sessions(df, keys, ts_ms, ts_ms, gap_ms, value, tie, rows_per_block, width, tasks)


def span_sessions(df: DataFrame, keys: list[str], start_ms: str, end_ms: str, value: str = "vc",
                  tie: str = "seq", rows_per_block: int = ROWS_PER_BLOCK, width: int | None = None,
                  tasks: int | None = None) -> DataFrame:
    """Per key, merge spans [start, end) that overlap or touch, directly or through a chain."""
    return sessions(df, keys, start_ms, end_ms, 0, value, tie, rows_per_block, width, tasks)


def numbered_in_arrival(df: DataFrame, keys: list[str], time_col: str = "pt", tie: str = "seq",
                        rows_per_block: int = ROWS_PER_BLOCK, width: int | None = None) -> DataFrame:
    """Add ``_n``: 1, 2, 3, ... per key in arrival order."""
    return arrival_scan(df, keys, [Scan("_n", "count", F.lit(1))], time_col, tie, rows_per_block, width)


def count_windows(df: DataFrame, keys: list[str], size: int, value: str = "vc", tie: str = "seq",
                  time_col: str = "pt", rows_per_block: int = ROWS_PER_BLOCK, width: int | None = None) -> DataFrame:
    """Per key, one result per full group of ``size`` rows in arrival order; a partial last group gives nothing."""
    n = numbered_in_arrival(df, keys, time_col, tie, rows_per_block, width)
    g = n.withColumn("grp", F.floor((F.col("_n") - 1) / F.lit(size)).cast("long") + 1)
    return (g.groupBy(*keys, "grp")
            .agg(F.count(F.lit(1)).alias("_cnt"),
                 F.min_by(tie, "_n").alias("first_seq"), F.max_by(tie, "_n").alias("last_seq"),
                 F.sum(F.col(value).cast("long")).alias("total"))
            .where(F.col("_cnt") == size).drop("_cnt"))


def sliding_count_windows(df: DataFrame, keys: list[str], size: int, slide: int, value: str = "vc",
                          tie: str = "seq", time_col: str = "pt",
                          rows_per_block: int = ROWS_PER_BLOCK, width: int | None = None) -> DataFrame:
    """Per key, at every ``slide``-th row n, a result over rows max(1, n-size+1) .. n.

    Row m belongs to the results at multiples of ``slide`` in [m, m+size-1];
    each row is expanded into those few results and aggregated.  A result
    exists only when its own last row exists.
    """
    n = numbered_in_arrival(df, keys, time_col, tie, rows_per_block, width)
    lo = F.ceil(F.col("_n") / F.lit(slide)).cast("long")
    hi = F.floor((F.col("_n") + F.lit(size - 1)) / F.lit(slide)).cast("long")
    e = n.select("*", F.explode(F.sequence(lo, hi)).alias("_w")).withColumn("n", F.col("_w") * F.lit(slide))
    return (e.groupBy(*keys, "n")
            .agg(F.count(F.lit(1)).alias("cnt"),
                 F.min_by(tie, "_n").alias("first_seq"), F.max_by(tie, "_n").alias("last_seq"),
                 F.sum(F.col(value).cast("long")).alias("total"), F.max("_n").alias("_top"))
            .where(F.col("_top") == F.col("n")).drop("_top"))


def range_frame_totals(df: DataFrame, keys: list[str], ts: str, frame: int, value: str = "vc",
                       rows_per_block: int = ROWS_PER_BLOCK, width: int | None = None) -> DataFrame:
    """Add ``cnt`` and ``total``: non-NULL values and their BIGINT sum per key over times [ts - frame, ts].

    A range frame is the difference of two prefix totals: what has come in up to
    ``ts`` minus what has left the frame by then.  Both are found in one blocked
    running sum, for which every row moves once.  Only a row that leaves the frame
    in a later block than its own is sent there too, to be taken off.  Every step
    splits a key over blocks, however dense the key is inside one frame.
    """
    width = width or block_width(df, F.col(ts), rows_per_block)
    leaves = F.try_add(F.col(ts), F.lit(frame + 1))
    later = F.coalesce(blocks_of(leaves, width) > blocks_of(F.col(ts), width), F.lit(False))
    moves = df.withColumn("_at", F.explode(F.when(later, F.array(F.col(ts), leaves)).otherwise(F.array(F.col(ts)))))
    comes = F.col("_at").eqNullSafe(F.col(ts))
    scans = []
    for name, amount in (("n", F.when(F.col(value).isNotNull(), 1).otherwise(0).cast("long")), ("s", F.col(value).cast("long"))):
        scans += [Scan(f"_in_{name}", "sum", F.when(comes, amount).otherwise(-amount)),
                  Scan(f"_out_{name}", "sum", F.when(~later, amount), lag=frame + 1)]
    seen = prefix_scan(moves, keys, [F.col("_at")], blocks_of(F.col("_at"), width), scans, peers=True, combine_first=True).where(comes)

    def inside(name: str) -> Column:
        return F.coalesce(F.col(f"_in_{name}"), F.lit(0)) - F.coalesce(F.col(f"_out_{name}"), F.lit(0))

    return seen.withColumns({"cnt": inside("n"), "total": F.when(inside("n") > 0, inside("s"))}).drop(
        "_at", *[s.name for s in scans])


def row_frame_stats(df: DataFrame, keys: list[str], order: list[str], preceding: int, value: str = "vc",
                    rows_per_block: int = ROWS_PER_BLOCK, width: int | None = None) -> DataFrame:
    """Add ``cnt`` and ``avg_<value>`` over each row and the ``preceding`` rows before it, per key in ``order``.

    One shuffle by (key, block of the first order column).  Inside a block a
    row frame covers everything except, for a block's first rows, the rows
    just before the block; those come from a carry: the last ``preceding``
    rows of each block (found in the same window pass), and
    of each block the tails of the ``preceding`` blocks before it, which is
    always enough because every block has at least one row.
    """
    first = order[0]
    width = width or block_width(df, F.col(first), rows_per_block)
    d = (df.withColumn(BLOCK, F.coalesce(blocks_of(F.col(first), width), F.lit(FIRST_BLOCK)))
         .repartition(*keys, BLOCK))
    w = Window.partitionBy(*keys, BLOCK).orderBy(*order)
    frame = w.rowsBetween(-preceding, Window.currentRow)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    d = d.withColumns({"_p": F.row_number().over(w), "_lc": F.count(value).over(frame),
                       "_ls": F.sum(F.col(value).cast("long")).over(frame), "_bn": F.count(F.lit(1)).over(whole)})
    tails = (d.where(F.col("_p") > F.col("_bn") - preceding)
             .groupBy(*keys, BLOCK)
             .agg(F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in order],
                                                       F.col(value).alias("v")))).alias("_tail")))
    earlier = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(-preceding, -1)
    carry = tails.select(*keys, BLOCK, F.flatten(F.collect_list("_tail").over(earlier)).alias("_all"))
    n_all = F.size("_all")
    carry = carry.select(*keys, BLOCK, F.slice("_all", F.greatest(n_all - preceding + 1, F.lit(1)),
                                                F.least(n_all, F.lit(preceding))).alias("_carry"))
    rows = d.join(carry, on=[*keys, BLOCK], how="inner")
    need = F.greatest(F.lit(preceding) - (F.col("_p") - 1), F.lit(0))
    n_carry = F.size("_carry")
    extra = F.slice("_carry", F.greatest(n_carry - need + 1, F.lit(1)), F.least(need, n_carry))
    extra_cnt = F.size(F.filter(extra, lambda x: x["v"].isNotNull()))
    extra_sum = F.aggregate(extra, F.lit(0).cast("long"), lambda acc, x: acc + F.coalesce(x["v"].cast("long"), F.lit(0)))
    cnt = F.col("_lc") + extra_cnt
    total = F.coalesce(F.col("_ls"), F.lit(0)) + extra_sum
    rows = rows.withColumns({"cnt": cnt.cast("long"),
                             f"avg_{value}": F.when(cnt > 0, total.cast("double") / cnt)})
    return rows.drop("_p", "_lc", "_ls", "_bn", "_carry", BLOCK)
