"""Jobs over stored bars: the series, indicators, labels and the training-set stages.

Each job takes a session and the folder holding the stored tables and returns a
DataFrame; jobs that must leave a table behind write it under the session's shared
checkpoint folder (``tickwise.session.work_path``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.config import BANK_RAW, PERIODS
from tickwise.functions.columns import present
from tickwise.operators import bank as bank_ops
from tickwise.operators import dataset as ds
from tickwise.operators import feature_scores as scores
from tickwise.operators import labels as lab
from tickwise.operators.blocks import number_rows
from tickwise.operators.indicators import inputs
from tickwise.session import materialize, read_table, work_path
from tickwise.sources.bars import current_bars, series
from tickwise.sources.stored import source_version, staged


def bars_series(spark: SparkSession, root: str) -> DataFrame:
    return series(read_table(spark, root, "bars"))


def _family(family: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return bank_ops.family_query(series(read_table(spark, root, "bars"), inputs([family])), family)

    job.__name__ = f"{family}_job"
    job.__doc__ = f"Indicator family ``{family}`` for every kept bar, periods 6 to 26."
    return job


rsi = _family("rsi")
williams_r = _family("wr")
mfi = _family("mfi")
roc = _family("roc")
cmf = _family("cmf")
cmo = _family("cmo")
sma = _family("sma")
wma = _family("wma")
hma = _family("hma")
cci = _family("cci")
dpo = _family("dpo")
kst = _family("kst")
bollinger_mid = _family("bb")
rsv = _family("rsv")
eom = _family("eom")


def volume_delta(spark: SparkSession, root: str) -> DataFrame:
    """Change in volume from the previous kept bar of the same symbol, as a whole number."""
    changes = _family("volume_delta")(spark, root)
    return changes.withColumn("volume_delta", F.nanvl("volume_delta", F.lit(None).cast("double")).cast("bigint"))


ibr = _family("ibr")
ema = _family("ema")
macd = _family("macd")
ppo = _family("ppo")
trix = _family("trix")
dmi = _family("dmi")
force_index = _family("fi")
kdj_k = _family("kdjk")


def bar_blocks(spark: SparkSession, root: str) -> bank_ops.BarBlocks:
    """The numbered bars that the indicator bank is made from. They are stored, with what each block of them starts from; the bank's rows are not."""
    version = source_version(spark, root, "bars")
    blocks = bank_ops.BarBlocks(staged(spark, "numbered_bars", version, lambda: bank_ops.number_series(series(read_table(spark, root, "bars"), BANK_RAW))))
    if blocks.several:
        blocks.starts = staged(spark, "block_starts", version, blocks.find_starts)
    return blocks


def indicator_bank(spark: SparkSession, root: str) -> DataFrame:
    """The wide feature table: raw columns and 18 arrays of 21 periods per bar. It is stored, and computed again only when the bars change."""
    return staged(spark, "indicator_bank", source_version(spark, root, "bars"), lambda: bar_blocks(spark, root).bank())


def order_bars(spark: SparkSession, root: str) -> DataFrame:
    """Current bars in time order per symbol, numbered from 0; nothing is dropped."""
    cur = current_bars(read_table(spark, root, "bars"))
    return number_rows(cur).select("symbol", "ts", "t", "close", "source_file")


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """Rows kept and lost per symbol when incomplete current bars are dropped; the complete
    rows are written as a table."""
    cur = current_bars(read_table(spark, root, "bars")).drop("_bucket")
    complete = F.lit(True)
    for c in ("open", "high", "low", "close", "adjusted_close", "volume", "dividend_amount", "split_coefficient"):
        complete = complete & (present(c) if c != "volume" else F.col(c).isNotNull())
    flagged = cur.withColumn("_complete", complete)
    flagged.filter("_complete").drop("_complete").write.mode("overwrite").parquet(
        work_path(spark, "complete_bars"))
    return flagged.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.sum(F.col("_complete").cast("long")).alias("rows_kept"),
    ).select("symbol", "rows_in", "rows_kept", (F.col("rows_in") - F.col("rows_kept")).alias("rows_dropped"))


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    """The first five current bars of every symbol. The per-symbol limit is planned as a
    window group limit, so each task keeps at most five rows per symbol before the shuffle."""
    cur = current_bars(read_table(spark, root, "bars"))
    w = Window.partitionBy("symbol").orderBy("ts")
    ranked = cur.withColumn("place", F.row_number().over(w)).filter(F.col("place") <= 5)
    return ranked.select("symbol", "ts", (F.col("place") - 1).cast("bigint").alias("t"), "open", "high", "low", "close", "volume")


def label_extrema(spark: SparkSession, root: str) -> DataFrame:
    """SELL / BUY / HOLD by first extreme of a centred 11-bar window."""
    return lab.label_extrema(bars_series(spark, root))


def label_crossover(spark: SparkSession, root: str) -> DataFrame:
    """Labels at crossings of the 30- and 90-bar moving means."""
    return lab.label_crossover(bars_series(spark, root))


def label_trend(spark: SparkSession, root: str) -> DataFrame:
    """UP / DOWN / STATIONARY by the mean close of the next 20 bars."""
    return lab.label_trend(bars_series(spark, root))


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    """The last 20 bars of five raw columns flattened into one 100-value row per bar."""
    return lab.lag_features(bars_series(spark, root))


def symbol_label_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and label: bar count and mean 14-period RSI."""
    s = bars_series(spark, root)
    labels = lab.label_extrema(s, keep=("symbol", "ts"))
    rsi14 = bank_ops.family_query(s, "rsi", periods=(14,))
    joined = labels.filter(F.col("label").isNotNull()).join(rsi14, ["symbol", "ts"])
    return joined.groupBy("symbol", "label").agg(F.count(F.lit(1)).alias("bars"),
                                                 F.avg("rsi_14").alias("avg_rsi_14"))


def feature_image(spark: SparkSession, root: str) -> DataFrame:
    """Each complete bar's first 225 bank features as a 15 x 15 grid."""
    return ds.image_rows(bar_blocks(spark, root).bank())


def settings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "symbol_settings")


def labelled_bars(spark: SparkSession, root: str) -> DataFrame:
    """Every kept bar with its label and ``split`` if it is a labelled row of the data set. How many rows of each symbol were
    left out for want of a value or of a label is stored beside them."""
    version = source_version(spark, root, "bars", "symbol_settings")
    rows = staged(spark, "labelled_bars", version, lambda: ds.labelled_bars(bar_blocks(spark, root), settings(spark, root)))
    staged(spark, "dropped_rows", version, lambda: ds.dropped_rows(rows))
    return rows


def labelled_blocks(spark: SparkSession, root: str, *splits: str) -> bank_ops.BarBlocks:
    """``labelled_bars`` to make the bank's rows from; with ``splits``, only rows of these keep their label."""
    bars = labelled_bars(spark, root)
    if splits:
        bars = bars.withColumn("labels", F.when(F.col("split").isin(*splits), F.col("labels")))
    return bank_ops.BarBlocks(bars, starts=bar_blocks(spark, root).starts)


def labelled_splits(spark: SparkSession, root: str) -> DataFrame:
    """Complete bank rows with their label and ``split``, stored in folders by split."""
    version = source_version(spark, root, "bars", "symbol_settings")
    return staged(spark, "labelled_splits", version, lambda: labelled_blocks(spark, root).bank(["labels", "split"], only="labels"), ["split"])


def labelled_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Complete bank rows labelled by each symbol's strategy; unlabelled rows dropped."""
    return labelled_splits(spark, root).drop("split")


def split_chronological(spark: SparkSession, root: str) -> DataFrame:
    """train / validation / test by time within each symbol at 80% and 90%."""
    return labelled_splits(spark, root).select("symbol", "ts", "split")


def split_stratified(spark: SparkSession, root: str) -> DataFrame:
    """Seeded shuffled split stratified by label."""
    return ds.split_stratified(labelled_bars(spark, root).filter("labels is not null")).select("symbol", "ts", "split")


def sample_weights(spark: SparkSession, root: str) -> DataFrame:
    """Class-balancing weight of each label per symbol."""
    return ds.sample_weights(labelled_bars(spark, root).filter("labels is not null"))


def minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    """Raw columns scaled to 0..1 by each symbol's own range."""
    s = bars_series(spark, root)
    j, cols = ds.apply_minmax(s, ds.fit_minmax(s))
    return j.select("symbol", "ts", *cols)


def zscore_scale(spark: SparkSession, root: str) -> DataFrame:
    """Raw columns standardised by each symbol's mean and population sd."""
    s = bars_series(spark, root)
    j, cols = ds.apply_zscore(s, ds.fit_zscore(s))
    return j.select("symbol", "ts", *cols)


def transform_splits(spark: SparkSession, root: str) -> DataFrame:
    """Standardisation fitted on each symbol's train split only, applied to every split,
    outputs suffixed ``_xf``; the fitted statistics are saved as a table."""
    rows = labelled_bars(spark, root).filter("labels is not null")
    stats = ds.fit_zscore(rows.filter(F.col("split") == "train"))
    stats = materialize(stats, work_path(spark, "transform_statistics"))
    j, cols = ds.apply_zscore(rows, stats, suffix="_xf")
    return j.select("symbol", "ts", "split", *cols, F.col("labels").alias("labels_xf"))


def train_rows(spark: SparkSession, root: str) -> DataFrame:
    return labelled_blocks(spark, root, "train").bank(["labels", "split"], only="labels")


def anova_scores(spark: SparkSession, root: str) -> DataFrame:
    """ANOVA F of every bank feature against the label, on training rows."""
    return scores.anova_scores(labelled_blocks(spark, root, "train"))


def mutual_info_scores(spark: SparkSession, root: str) -> DataFrame:
    """Binned mutual information of every bank feature with the label, on training rows."""
    return scores.mutual_info_scores(labelled_blocks(spark, root, "train"))


def select_features(spark: SparkSession, root: str) -> DataFrame:
    """225 features among the best by both scores, in bank order; the manifest is stored."""
    def choose() -> DataFrame:
        rows = labelled_blocks(spark, root, "train")
        stats = materialize(scores.class_moments(rows), work_path(spark, "class_moments"))
        # The choice is counted before it is stored, and the features of all rows should not be made for each.
        shared = materialize(scores.mutual_info_scores(rows, stats=stats), work_path(spark, "mutual_info"))
        return ds.select_features(scores.anova_scores(rows, stats=stats), shared)

    return staged(spark, "feature_manifest", source_version(spark, root, "bars", "symbol_settings"), choose).orderBy("position")


def label_latest_rows(snapshot: DataFrame, settings_df: DataFrame) -> DataFrame:
    """Labelled-dataset columns computed on a latest-bars snapshot alone (adjusted close is
    absent from that layout, so it is not part of the completeness test and stays NULL)."""
    from tickwise.sources.bars import kept_series

    kept = kept_series(snapshot)
    bank = materialize(bank_ops.indicator_bank(kept), work_path(snapshot.sparkSession, "latest_bank"))
    raw = [c for c in BANK_RAW if c != "adjusted_close"]
    return ds.labelled_dataset(bank, settings_df, raw=raw)


__all__ = [n for n in dir() if not n.startswith("_")] + ["PERIODS"]
