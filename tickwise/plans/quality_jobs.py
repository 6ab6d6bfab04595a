"""Quality, profile, schema, skew and drift jobs over stored bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import dataset as ds
from tickwise.operators import profile as prof
from tickwise.operators import quality as qual
from tickwise.operators.blocks import number_rows
from tickwise.operators.labels import label_extrema
from tickwise.session import materialize, read_table, work_path
from tickwise.sources.bars import current_bars, series


def check_raw_bars(spark: SparkSession, root: str, raise_on_failure: bool = False) -> DataFrame:
    """The raw-data expectation suite per symbol and for the table, with a verdict."""
    report = qual.expectation_suite(read_table(spark, root, "bars"), read_table(spark, root, "symbol_settings"))
    if raise_on_failure:
        qual.verdict(report, raise_on_failure=True)
    return report


def duplicate_series(spark: SparkSession, root: str) -> DataFrame:
    """Symbols whose stored bar tables are identical."""
    return qual.duplicate_series(read_table(spark, root, "bars"))


def dataset_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    """Order-independent fingerprint, rows and files of each symbol's stored bars."""
    return qual.dataset_fingerprint(read_table(spark, root, "bars"))


def current_with_split(spark: SparkSession, root: str) -> DataFrame:
    """Current bars with their chronological ``split``."""
    return ds.with_positions(current_bars(read_table(spark, root, "bars"))).withColumn("split", ds.chronological_split_expr())


def profile_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Per split and numeric column: counts, moments, extremes, median and deciles."""
    bars = current_with_split(spark, root).select("split", *prof.NUMERIC)
    return prof.profile_numeric(materialize(bars, work_path(spark, "split_bars")))


def compare_splits(spark: SparkSession, root: str) -> DataFrame:
    """Train and test profiles side by side."""
    return prof.compare_splits(current_with_split(spark, root))


def approx_profile(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based distinct counts and quantiles per symbol for very large inputs."""
    return prof.approx_profile(read_table(spark, root, "bars"))


def profile_categorical(spark: SparkSession, root: str) -> DataFrame:
    """Distinct count, top values and mean length of the text columns of bars."""
    return prof.profile_categorical(read_table(spark, root, "bars"))


def histogram_density(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol histogram of close with a kernel density at each bin centre."""
    return prof.histogram_density(series(read_table(spark, root, "bars")))


def infer_schema(spark: SparkSession, root: str) -> DataFrame:
    """Inferred schema of bars: type, presence and small domains."""
    return prof.infer_schema(read_table(spark, root, "bars"))


def schema_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Newly landed vendor rows checked against the schema inferred from bars."""
    from tickwise.sources.vendor import parse_vendor_lines

    parsed, _ = parse_vendor_lines(read_table(spark, root, "vendor_lines"))
    return prof.schema_anomalies(prof.infer_schema(read_table(spark, root, "bars")), parsed)


def import_schema(spark: SparkSession, root: str, schema_path: str | None = None) -> DataFrame:
    """Validate bars against a supplied schema instead of the inferred one.

    The supplied schema is a JSON table of (column, type, required, domain); without one the
    inferred schema is used with the hand edit this project applies: ``symbol`` is not
    restricted to a domain, so new listings are not flagged."""
    bars = read_table(spark, root, "bars")
    if schema_path:
        schema = spark.read.schema("column STRING, type STRING, required BOOLEAN, presence DOUBLE, "
                                   "domain ARRAY<STRING>").json(schema_path)
    else:
        inferred = prof.infer_schema(bars)
        schema = inferred.withColumn("domain", F.when(F.col("column") == "symbol", F.lit(None)).otherwise(
            F.col("domain")))
    return prof.schema_anomalies(schema, bars)


def skew_linf(spark: SparkSession, root: str) -> DataFrame:
    """Largest gap in a symbol's share between current bars and scored rows."""
    cur = current_bars(read_table(spark, root, "bars")).select("symbol")
    served = read_table(spark, root, "predictions").select("symbol", "ts").distinct().select("symbol")
    return prof.skew_linf(cur, served)


def drift_linf(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year change of the label mix."""
    return prof.drift_linf(label_extrema(series(read_table(spark, root, "bars")), keep=("symbol", "ts")))


def drift_js(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year Jensen-Shannon divergence of one-bar returns."""
    from tickwise.operators.blocks import HOME, block_window, with_blocks

    s = series(read_table(spark, root, "bars"))
    rows = with_blocks(number_rows(s), 1, 0)
    prev = F.lag("close", 1).over(block_window())
    r = F.when(prev > 0, F.col("close") / prev - 1)
    ret = rows.select("ts", HOME, r.alias("r")).filter(F.col(HOME) & F.col("r").isNotNull())
    return prof.drift_js(ret)


def seasonal_decompose(spark: SparkSession, root: str) -> DataFrame:
    """Additive trend, 60-bar season and residual of each symbol's close."""
    from tickwise.operators.seasonal import decompose

    return decompose(series(read_table(spark, root, "bars")))
