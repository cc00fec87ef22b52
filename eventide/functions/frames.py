"""Window frames that stay parallel when one key holds a large share of the rows.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task. The
helpers here cut each key's rows into slices that can be processed in parallel
and copy into every slice just the rows its frames reach back to:

* ``equal_slices`` cuts each key's rows into time slices, and busy slices again into
  parts of about equal row counts.
* ``running_agg_by_time``: running sums and maxima (RANGE frames from the start of a key),
  as a running value within each slice plus the totals of the slices before.
* ``trailing_sums``: sums over the last ``span`` of time, joined from two running sums.
* ``number_rows`` and ``chunked_rows_window``: ROWS frames that reach back at
  most ``preceding`` rows. Rows get their exact 0-based position within the key
  (counts per slice, a running offset over them, and a row number within the
  slice); chunks of ``chunk_rows`` positions are then processed in parallel,
  each with the ``preceding`` rows before it as context.
* ``running_agg``: unbounded running sums and maxima by chunk totals plus a
  within-chunk running value.

All results are exact; nothing is sampled or capped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.joins import null_safe_join
from eventide.session import checkpoint_root

HOUR_MICROS = 3_600_000_000
# Slices into which a busy slice is cut.
PARTS = 64

IDX = "_idx"
CHUNK = "_chunk"
OWN = "_own"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from the written copy.

    Used where several branches of a plan read the same intermediate result:
    without it each branch would recompute the result from the source tables.
    A reliable checkpoint also survives the loss of executors.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def equal_slices(df: DataFrame, keys: Sequence[str], at: str, width: int = HOUR_MICROS, most_rows: int = 1_000_000) -> DataFrame:
    """Add ``_wide`` and ``_part``, which cut each key's rows, ordered by the number ``at``, into slices.

    A slice covers a range of ``width``. Where that holds more than ``most_rows`` rows of a key, it
    is cut again into ``PARTS`` slices of about equal row counts, so that neither a busy key nor
    its busiest hour ends up in one task. Rows with the same ``at`` stay together.
    """
    wide = df.withColumn("_wide", F.floor(F.col(at) / F.lit(width)))
    by = [*keys, "_wide"]
    busy = wide.groupBy(*by).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > most_rows).drop("_n")
    cuts = (null_safe_join(wide.select(*by, F.col(at).alias("_cut")), busy, by, "left_semi").groupBy(*by)
            .agg(F.percentile_approx("_cut", [k / PARTS for k in range(1, PARTS)]).alias("_cuts")))
    part = F.coalesce(F.size(F.filter("_cuts", lambda cut: cut <= F.col(at))), F.lit(0))
    return null_safe_join(wide, cuts, by).withColumn("_part", F.when(F.col("_cuts").isNull(), 0).otherwise(part)).drop("_cuts")


def number_rows(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str | Column], ts_col: str,
                most_rows: int = 1_000_000) -> DataFrame:
    """Add ``_idx``, the exact 0-based position of each row within its key.

    Positions follow ``order_cols`` (which must start with the time column).
    Rows are numbered within the slices of ``equal_slices``; only the counts of
    the slices, a table far smaller than the data, need a running sum per key.
    """
    sliced = equal_slices(df.withColumn("_at", F.unix_micros(F.col(ts_col))), keys, "_at", most_rows=most_rows).drop("_at")
    by = [*keys, "_wide", "_part"]
    offsets = sliced.groupBy(*by).agg(F.count(F.lit(1)).alias("_n")).select(*by, F.coalesce(
        F.sum("_n").over(Window.partitionBy(*keys).orderBy("_wide", "_part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*by).orderBy(*order_cols)
    return materialize(null_safe_join(sliced, offsets, by)
                       .withColumn(IDX, F.col("_offset") + F.row_number().over(within) - 1)
                       .drop("_wide", "_part", "_offset"))


def chunked_rows_window(numbered: DataFrame, keys: Sequence[str], preceding: int,
                        make_cols: Callable[[Window], Column | Sequence[Column]],
                        chunk_rows: int = 1_000_000, reused: bool = True) -> DataFrame:
    """Evaluate ROWS window columns whose frames reach back at most ``preceding`` rows.

    ``make_cols`` receives a window spec ordered by ``_idx`` without a frame.
    Each chunk of ``chunk_rows`` positions runs as its own window partition,
    with the ``preceding`` rows before it copied in as context. ``reused``
    checkpoints the result for callers that read it more than once.
    """
    if preceding >= chunk_rows:
        raise ValueError("chunk_rows must exceed the frame length")
    chunk = F.floor(F.col(IDX) / F.lit(chunk_rows))
    own = numbered.withColumn(CHUNK, chunk).withColumn(OWN, F.lit(True))
    context = (own.filter(F.col(IDX) % F.lit(chunk_rows) >= F.lit(chunk_rows - preceding))
               .withColumn(CHUNK, F.col(CHUNK) + 1).withColumn(OWN, F.lit(False)))
    w = Window.partitionBy(*keys, CHUNK).orderBy(IDX)
    cols = make_cols(w)
    cols = [cols] if isinstance(cols, Column) else list(cols)
    src = own.unionByName(context) if preceding > 0 else own
    out = src.select("*", *cols).filter(F.col(OWN)).drop(OWN)
    return materialize(out) if reused else out


def running_agg(numbered: DataFrame, keys: Sequence[str], specs: dict[str, tuple[Column, str]],
                chunk_rows: int = 1_000_000) -> DataFrame:
    """Add running ``sum`` or ``max`` columns over each key's rows up to and including this one.

    ``specs`` maps an output name to ``(value, "sum" | "max")``. Each chunk of
    positions runs as its own window; the totals of earlier chunks come from a
    per-(key, chunk) aggregate and a running total over that small table.
    """
    fns = {"sum": F.sum, "max": F.max}
    chunked = numbered.withColumn(CHUNK, F.floor(F.col(IDX) / F.lit(chunk_rows)))
    for i, (name, (value, _)) in enumerate(specs.items()):
        chunked = chunked.withColumn(f"_v{i}", value)
    totals = chunked.groupBy(*keys, CHUNK).agg(
        *[fns[how](f"_v{i}").alias(f"_t{i}") for i, (_, how) in enumerate(specs.values())])
    before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select(*keys, CHUNK, *[fns[how](f"_t{i}").over(before).alias(f"_p{i}")
                                           for i, (_, how) in enumerate(specs.values())])
    w = Window.partitionBy(*keys, CHUNK).orderBy(IDX).rowsBetween(Window.unboundedPreceding, 0)
    out = chunked.join(prefix, [*keys, CHUNK])
    for i, (name, (_, how)) in enumerate(specs.items()):
        within = fns[how](f"_v{i}").over(w)
        if how == "sum":
            total = (F.when(F.col(f"_p{i}").isNull() & within.isNull(), F.lit(None))
                     .otherwise(F.coalesce(F.col(f"_p{i}"), F.lit(0)) + F.coalesce(within, F.lit(0))))
        else:
            total = F.greatest(F.col(f"_p{i}"), within)
        out = out.withColumn(name, total)
    drops = [c for c in out.columns if c.startswith(("_v", "_p")) and c[2:].isdigit()]
    return out.drop(*drops, CHUNK)


def running_agg_by_time(df: DataFrame, keys: Sequence[str], ts_col: str, specs: dict[str, tuple[Column, str]],
                        strict: bool = False, backwards: bool = False, slice_width: timedelta = timedelta(hours=1),
                        most_rows: int = 1_000_000) -> DataFrame:
    """Add running ``sum`` or ``max`` columns over the key's rows at or before this row's time.

    Rows at the same instant are peers and share one value (a RANGE frame);
    with ``strict`` only rows strictly earlier count, and ``backwards`` takes
    later rows instead of earlier ones. Each slice of ``equal_slices`` runs as
    its own window; the totals of the slices before come from an aggregate per
    slice and a running total over that small table.
    """
    fns = {"sum": F.sum, "max": F.max}
    at = F.unix_micros(F.col(ts_col))
    base = df.withColumn("_at", -at if backwards else at)
    for i, (value, _) in enumerate(specs.values()):
        base = base.withColumn(f"_v{i}", value)
    base = equal_slices(base, keys, "_at", int(slice_width.total_seconds() * 1_000_000), most_rows)
    by = [*keys, "_wide", "_part"]
    totals = base.groupBy(*by).agg(*[fns[how](f"_v{i}").alias(f"_t{i}") for i, (_, how) in enumerate(specs.values())])
    before = Window.partitionBy(*keys).orderBy("_wide", "_part").rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select(*by, *[fns[how](f"_t{i}").over(before).alias(f"_p{i}") for i, (_, how) in enumerate(specs.values())])
    w = Window.partitionBy(*by).orderBy("_at").rangeBetween(Window.unboundedPreceding, -1 if strict else Window.currentRow)
    out = null_safe_join(base, prefix, by)
    for i, (name, (_, how)) in enumerate(specs.items()):
        within = fns[how](f"_v{i}").over(w)
        if how == "sum":
            total = (F.when(F.col(f"_p{i}").isNull() & within.isNull(), F.lit(None))
                     .otherwise(F.coalesce(F.col(f"_p{i}"), F.lit(0)) + F.coalesce(within, F.lit(0))))
        else:
            total = F.greatest(F.col(f"_p{i}"), within)
        out = out.withColumn(name, total)
    return out.drop(*[f"_{c}{i}" for c in "vp" for i in range(len(specs))], "_wide", "_part", "_at")


def trailing_sums(df: DataFrame, keys: Sequence[str], ts_col: str, span: timedelta, specs: dict[str, Column],
                  most_rows: int = 1_000_000) -> DataFrame:
    """Add sums over the key's rows in ``[t - span, t)``, in time that grows with the rows and not with their square.

    Time is cut into stretches of length ``span``. The rows since ``t - span`` are then the end of
    one stretch, summed backwards, and the start of the next, summed forwards; nothing is ever
    subtracted, so sums of doubles stay as exact as a direct sum. Sums without rows are null.
    """
    span_us = int(span.total_seconds() * 1_000_000)
    stretch = F.floor(F.unix_micros(F.col(ts_col)) / F.lit(span_us))
    own = df.withColumn("_stretch", stretch)
    running = {"strict": True, "most_rows": most_rows}
    starts = running_agg_by_time(own, [*keys, "_stretch"], ts_col, {f"_start_{n}": (v, "sum") for n, v in specs.items()}, **running)
    values = own.select(*keys, "_stretch", ts_col, *[v.alias(n) for n, v in specs.items()])
    # One row for each instant looks back into the stretch before it.
    asks = own.select(*keys, F.col(ts_col).alias("_asked")).distinct().select(
        *keys, (F.floor(F.unix_micros("_asked") / F.lit(span_us)) - 1).alias("_stretch"), (F.col("_asked") - F.lit(span)).alias(ts_col), "_asked")
    ends = running_agg_by_time(values.unionByName(asks, allowMissingColumns=True), [*keys, "_stretch"], ts_col,
                               {f"_end_{n}": (F.col(n), "sum") for n in specs}, backwards=True, most_rows=most_rows)
    ends = ends.where(F.col("_asked").isNotNull()).select(*keys, F.col("_asked").alias(ts_col), *[f"_end_{n}" for n in specs])
    out = null_safe_join(starts, ends, [*keys, ts_col])
    sums = {n: F.coalesce(F.col(f"_start_{n}") + F.col(f"_end_{n}"), f"_start_{n}", f"_end_{n}") for n in specs}
    return out.withColumns(sums).drop("_stretch", *[f"_{part}_{n}" for part in ("start", "end") for n in specs])


def running_sum_by_time(df: DataFrame, keys: Sequence[str], ts_col: str, value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of non-null ``value`` over the key's rows at or before this row's time."""
    return running_agg_by_time(df, keys, ts_col, {name: (value, "sum")})
