"""From the indicator bank to a training set: completeness, labels, splits, scaling,
class weights, feature selection, and image-shaped rows."""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from tickwise.config import BANK_FAMILIES, BANK_RAW, DEFAULT_BLOCK_ROWS, PERIODS
from tickwise.functions.columns import all_finite, norm_symbol, present
from tickwise.operators.bank import BarBlocks, bank_feature_names, flat_bank_columns
from tickwise.operators.blocks import number_rows
from tickwise.operators.labels import label_numbered
from tickwise.session import materialize, work_path

SCALED = ("open", "high", "low", "close", "volume")


def complete_rows(bank: DataFrame, raw: Iterable[str] = BANK_RAW) -> DataFrame:
    """Bank rows with no NULL or NaN in any raw column or array element."""
    cond = F.lit(True)
    for c in raw:
        cond = cond & present(c)
    for f in BANK_FAMILIES:
        cond = cond & F.forall(F.col(f), lambda x: x.isNotNull() & ~F.isnan(x))
    return bank.filter(cond)


def current_strategy(settings: DataFrame) -> DataFrame:
    """Each symbol's current labelling strategy: the newest settings row per symbol, with
    hand-typed symbols matched after trimming and upper-casing."""
    return (settings.withColumn("symbol", norm_symbol("symbol"))
            .groupBy("symbol").agg(F.max_by("strategy_type", "updated_at").alias("strategy_type")))


def bar_labels(complete: DataFrame, settings: DataFrame | None, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """``symbol, ts, labels`` of complete bank rows by each symbol's strategy (extrema by
    default, moving-mean crossings for ``30_90_ma``), unlabelled rows dropped.

    Only ``symbol, ts, close`` (and the strategy) go through the numbering and label
    windows, so their shuffles move a few columns rather than the whole bank row."""
    narrow = complete.select("symbol", "ts", "close")
    if settings is not None:
        narrow = narrow.join(current_strategy(settings), "symbol", "left")
        labelled = label_numbered(narrow, "strategy_type", block_rows=block_rows, keep=["symbol", "ts"])
    else:
        labelled = label_numbered(narrow, None, block_rows=block_rows, keep=["symbol", "ts"])
    return labelled.filter(F.col("labels").isNotNull())


def join_narrow(wide: DataFrame, narrow: DataFrame) -> DataFrame:
    """Join bank rows with a few columns of the same bars on ``(symbol, ts)``.

    A bank row is some 3 kB, most of it arrays, whose length the planner doesn't know: left to itself, it may take the wide side for
    small and gather it in one process to broadcast it, or sort it, which spills it once more. So each task hashes its narrow rows."""
    return wide.join(narrow.hint("shuffle_hash"), ["symbol", "ts"])


def labelled_dataset(bank: DataFrame, settings: DataFrame | None, raw: Iterable[str] = BANK_RAW,
                     block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Complete bank rows labelled by each symbol's strategy (extrema by default, moving-mean
    crossings for ``30_90_ma``), computed on the complete rows only, unlabelled rows dropped.
    The labels are computed on a narrow projection and joined back once on ``(symbol, ts)``."""
    rows = complete_rows(bank, raw)
    labels = bar_labels(rows, settings, block_rows)
    return join_narrow(rows, labels).select(*rows.columns, "labels")


def flag_complete(blocks: BarBlocks) -> DataFrame:
    """The bars of ``blocks`` with ``complete``: whether they have a value for every feature. The features are looked at where they are made."""
    names = bank_feature_names(blocks.periods)
    fields = blocks.numbered.schema.fields

    def flag(rows: pd.DataFrame) -> pd.DataFrame:
        return rows[[f.name for f in fields]].assign(complete=rows[names].notna().all(axis=1))

    return blocks.frame(flag, StructType([*fields, StructField("complete", BooleanType())]))


def labelled_bars(blocks: BarBlocks, settings: DataFrame | None, train: float = 0.8, val: float = 0.9) -> DataFrame:
    """The bars of ``blocks`` with ``complete``, and with ``labels`` and their chronological ``split`` where they are labelled rows of the data
    set (the others have NULL). A bar is some 100 bytes, its features are 3 kB, so these columns say which rows to make, and no wide row is stored or joined."""
    bars = materialize(flag_complete(blocks), work_path(blocks.numbered.sparkSession, "complete_flags"))
    # Numbering reads the labels twice, and making them takes several windows.
    labels = materialize(bar_labels(bars.filter("complete"), settings, blocks.block_rows), work_path(blocks.numbered.sparkSession, "bar_labels"))
    return bars.join(split_chronological(labels, train, val), ["symbol", "ts"], "left")


def dropped_rows(bars: DataFrame) -> DataFrame:
    """Per symbol of ``labelled_bars``: ``rows``, those dropped as ``incomplete``, and those dropped as ``unlabelled``."""
    return bars.groupBy("symbol").agg(F.count("*").alias("rows"), F.count_if(~F.col("complete")).alias("incomplete"),
                                      F.count_if(F.col("complete") & F.col("labels").isNull()).alias("unlabelled"))


def with_positions(df: DataFrame, key: str = "symbol") -> DataFrame:
    """Add ``p`` (0-based position by ts within the symbol) and ``n_rows`` (rows of the
    symbol), both computed without a task per symbol."""
    return number_rows(df, key, "ts", "p", "n_rows")


def chronological_split_expr(p: str = "p", n: str = "n_rows", train: float = 0.8, val: float = 0.9):
    pc, nc = F.col(p), F.col(n)
    return (F.when(pc < F.floor(nc * F.lit(train)), F.lit("train"))
            .when(pc < F.floor(nc * F.lit(val)), F.lit("validation"))
            .otherwise(F.lit("test")))


def split_chronological(rows: DataFrame, train: float = 0.8, val: float = 0.9) -> DataFrame:
    """Add ``split``: each symbol's first 80% of rows by time train, the next 10% validation,
    the rest test."""
    pos = with_positions(rows)
    return pos.withColumn("split", chronological_split_expr("p", "n_rows", train, val)).drop("p", "n_rows")


def epoch_micros(ts: str = "ts"):
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp, independent of the
    session time zone."""
    c = F.col(ts)
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("bigint")
    secs = F.hour(c) * 3600 + F.minute(c) * 60
    frac = (F.date_part(F.lit("SECOND"), c) * F.lit(1000000)).cast("bigint")
    return days * F.lit(86400000000) + secs.cast("bigint") * F.lit(1000000) + frac


def split_stratified(rows: DataFrame, seed: int = 2, test: float = 0.2) -> DataFrame:
    """Shuffled split stratified by (symbol, label): 20% test, then of the remaining R rows of
    a symbol, 80% train if 0.7*R < 2500 else 70%, the rest validation.

    The shuffle order is the md5 of ``seed|symbol|microseconds``. Ranks inside a
    (symbol, label) group come from counts per leading md5 byte, so a large group is spread
    over 256 buckets rather than one task."""
    key = F.md5(F.concat_ws("|", F.lit(str(seed)), F.col("symbol"), epoch_micros("ts").cast("string")))
    df = rows.withColumn("_h", key).withColumn("_hb", F.substring("_h", 1, 2))
    grp = ["symbol", "labels"]
    counts = df.groupBy(*grp, "_hb").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*grp).orderBy("_hb").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*grp)
    offsets = counts.select(*grp, "_hb", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
                            F.sum("_n").over(whole).alias("_g"))
    within = Window.partitionBy(*grp, "_hb").orderBy("_h", "ts")
    ranked = df.join(offsets, [*grp, "_hb"]).withColumn("_r", F.col("_off") + F.row_number().over(within) - 1)
    n_test = F.bround(F.col("_g") * F.lit(test), 0)
    ranked = ranked.withColumn("_ntest", n_test).withColumn("_is_test", F.col("_r") < F.col("_ntest"))
    rest = ranked.groupBy("symbol").agg(F.sum(F.when(~F.col("_is_test"), 1).otherwise(0)).alias("_rest"))
    ranked = ranked.join(rest, "symbol")
    q = F.when(F.lit(0.7) * F.col("_rest") < 2500, F.lit(0.8)).otherwise(F.lit(0.7))
    h = F.col("_g") - F.col("_ntest")
    r2 = F.col("_r") - F.col("_ntest")
    split = (F.when(F.col("_is_test"), F.lit("test"))
             .when(r2 < F.bround(q * h, 0), F.lit("train")).otherwise(F.lit("validation")))
    return ranked.withColumn("split", split).drop("_h", "_hb", "_off", "_g", "_r", "_ntest", "_is_test", "_rest")


def sample_weights(rows: DataFrame, label: str = "labels") -> DataFrame:
    """Class-balancing weight per (symbol, label): rows / (classes * class rows)."""
    counts = rows.groupBy("symbol", label).agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("symbol")
    return counts.select("symbol", F.col(label).alias("label"), "rows",
                         (F.sum("rows").over(w) / (F.count(F.lit(1)).over(w) * F.col("rows"))).alias("weight"))


def fit_minmax(rows: DataFrame, columns=SCALED, key: str = "symbol") -> DataFrame:
    aggs = []
    for c in columns:
        aggs += [F.min(F.col(c).cast("double")).alias(f"{c}_lo"), F.max(F.col(c).cast("double")).alias(f"{c}_hi")]
    return rows.groupBy(key).agg(*aggs)


def apply_minmax(rows: DataFrame, stats: DataFrame, columns=SCALED, key: str = "symbol", suffix: str = "_s"):
    """(x - lo) / (hi - lo), with divisor 1 for a constant column; no clipping."""
    j = rows.join(stats, key)
    out = []
    for c in columns:
        rng = F.col(f"{c}_hi") - F.col(f"{c}_lo")
        out.append(((F.col(c).cast("double") - F.col(f"{c}_lo")) / F.when(rng == 0, F.lit(1.0)).otherwise(rng))
                   .alias(f"{c}{suffix}"))
    return j, out


def fit_zscore(rows: DataFrame, columns=SCALED, key: str = "symbol") -> DataFrame:
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"{c}_mean"), F.stddev_pop(x).alias(f"{c}_sd")]
    return rows.groupBy(key).agg(*aggs)


def apply_zscore(rows: DataFrame, stats: DataFrame, columns=SCALED, key: str = "symbol", suffix: str = "_s"):
    """(x - mean) / sd with the population sd, divisor 1 where sd = 0. Rows whose key has no
    statistics keep their place with NULL values."""
    j = rows.join(stats, key, "left")
    out = []
    for c in columns:
        sd = F.col(f"{c}_sd")
        out.append(((F.col(c).cast("double") - F.col(f"{c}_mean")) / F.when(sd == 0, F.lit(1.0)).otherwise(sd))
                   .alias(f"{c}{suffix}"))
    return j, out


class TooFewFeatures(RuntimeError):
    pass


def select_features(anova: DataFrame, mi: DataFrame, top: int = 350, keep: int = 225,
                    periods: Iterable[int] = PERIODS) -> DataFrame:
    """Features in both top-``top`` lists, ordered by summed rank then name, first ``keep``.

    Raises ``TooFewFeatures`` when fewer than ``keep`` are common."""
    a = anova.filter(F.col("rank") <= top).select("feature", F.col("rank").alias("ra"))
    m = mi.filter(F.col("rank") <= top).select("feature", F.col("rank").alias("rm"))
    both = a.join(m, "feature")
    names = bank_feature_names(periods)
    pos = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("feature")) - 1
    chosen = both.select("feature", (F.col("ra") + F.col("rm")).alias("s"), pos.cast("int").alias("position"))
    ordered = chosen.withColumn("_o", F.row_number().over(Window.orderBy("s", "feature")))
    picked = ordered.filter(F.col("_o") <= keep)
    n = picked.count()
    if n < keep:
        raise TooFewFeatures(f"only {n} features are among the best by both scores; {keep} are needed")
    return picked.select("position", "feature").orderBy("position")


def image_rows(bank: DataFrame, side: int = 15, periods: Iterable[int] = PERIODS) -> DataFrame:
    """Each complete row's first side*side bank features (adjusted close skipped) as a
    row-major side x side grid."""
    names = [n for n in bank_feature_names(periods) if n != "adjusted_close"][: side * side]
    flat = bank.select("symbol", "ts", *flat_bank_columns(periods))
    vec = F.array(*[F.col(n).cast("double") for n in names])
    with_vec = flat.select("symbol", "ts", vec.alias("_v")).filter(
        F.forall("_v", lambda x: x.isNotNull() & ~F.isnan(x)))
    grid = F.transform(F.sequence(F.lit(0), F.lit(side - 1)),
                       lambda i: F.slice("_v", i * side + 1, side))
    return with_vec.select("symbol", "ts", grid.alias("image"))


__all__ = ["labelled_dataset", "split_chronological", "split_stratified", "sample_weights",
           "select_features", "image_rows", "all_finite"]
