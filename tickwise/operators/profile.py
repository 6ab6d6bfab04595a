"""Profiles, schemas, skew and drift of bar tables and their labels."""

from __future__ import annotations

import functools
import math
import operator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import present
from tickwise.session import materialize, work_path

NUMERIC = ("open", "high", "low", "close", "adjusted_close", "volume", "dividend_amount", "split_coefficient")
DECILES = tuple(round(0.1 * i, 1) for i in range(1, 10))


def long_numeric(df: DataFrame, keys=("split",), features=NUMERIC) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in features])
    return df.select(*keys, F.inline(pairs))


#: So many features are summarised at a time.
GROUPED = 40
#: The sketch of a group's values is off by one part in so many of its rows at most.
SKETCH = 20_000
#: Share of a group's rows on either side of a percentile's place that are looked at exactly: six times what the sketch may be off.
MARGIN = 6 / SKETCH


def _statistics(rows: DataFrame, keys, features) -> DataFrame:
    """Counts, moments and extremes per key and feature, and for each percentile the bounds ``lo`` and ``hi`` that its value lies between."""
    long = long_numeric(rows, keys, features)
    ok = present("value")
    v = F.when(ok, F.col("value"))
    bounds = [F.percentile_approx(v, F.array(*[F.lit(q + side) for q in DECILES]), SKETCH) for side in (-MARGIN, MARGIN)]
    agg = long.groupBy(*keys, "feature").agg(
        F.count(v).alias("count"), F.sum((~ok).cast("long")).alias("missing"),
        F.sum((v == 0).cast("long")).alias("zeros"), F.avg(v).alias("mean"), F.stddev_pop(v).alias("sd"),
        F.min(v).alias("min"), F.max(v).alias("max"), bounds[0].alias("lo"), bounds[1].alias("hi"))
    # In a small group the margin is less than a few rows, so all of its values are looked at.
    few = F.col("count") <= SKETCH
    return agg.withColumns({side: F.when(few, F.array_repeat(F.col(end), len(DECILES))).otherwise(F.col(side)) for side, end in (("lo", "min"), ("hi", "max"))})


def _deciles(rows: DataFrame, stats: DataFrame, keys, features) -> DataFrame:
    """The exact ``deciles`` per key and feature, from the values between the bounds in ``stats`` and the number of those elsewhere.

    A decile interpolates between the two order statistics next to its place."""
    keys = [*keys, "feature"]
    known = stats.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("count").alias("_count"),
                         *[F.col(side)[i].alias(f"_{side}{i}") for side in ("lo", "hi") for i in range(len(DECILES))])
    long = long_numeric(rows, keys[:-1], features).filter(present("value"))
    same = functools.reduce(operator.and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    value, places = F.col("value"), range(len(DECILES))
    # There is one row per key and feature, so every task can have them all.
    cells = long.join(F.broadcast(known), same).select(
        *keys, "_count", sum((value > F.col(f"_hi{i}")).cast("int") for i in places).alias("_part"),
        F.when(functools.reduce(operator.or_, [value.between(F.col(f"_lo{i}"), F.col(f"_hi{i}")) for i in places]), value).alias("_value"))
    counts = cells.groupBy(*keys, "_count", "_part", "_value").agg(F.count("*").alias("_n"))
    upto = F.sum("_n").over(Window.partitionBy(*keys).orderBy("_part", F.col("_value").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0))
    place = lambda q: (F.col("_count") - 1) * F.lit(q)
    at = lambda rank: F.min_by("_value", F.when(F.col("_upto") > rank, F.col("_upto")))
    found = counts.withColumn("_upto", upto).groupBy(*keys, "_count").agg(
        *[at(f(place(q))).alias(f"_{name}{i}") for name, f in (("below", F.floor), ("above", F.ceil)) for i, q in enumerate(DECILES)])

    def between(i: int, q: float):
        below, above = F.col(f"_below{i}"), F.col(f"_above{i}")
        return F.when(below == above, below).otherwise((F.ceil(place(q)) - place(q)) * below + (place(q) - F.floor(place(q))) * above)

    return found.select(*[F.col(k).alias(f"_{k}") for k in keys], F.array(*[between(i, q) for i, q in enumerate(DECILES)]).alias("deciles"))


def profile_numeric(rows: DataFrame, keys=("split",), features=NUMERIC) -> DataFrame:
    """count, missing, zeros, mean, population sd, min, median, max and deciles per key and
    feature over values neither NULL nor NaN (percentiles interpolate between order
    statistics).

    ``rows`` are read twice. No task holds all values of a feature: a sketch first tells about where the percentiles
    are, and then only the values around these places are sorted."""
    features = list(features)
    # Beyond 128 groups, Spark would sort the rows of all features to summarise them.
    parts = [_statistics(rows, keys, features[i:i + GROUPED]) for i in range(0, len(features), GROUPED)]
    stats = materialize(functools.reduce(DataFrame.unionByName, parts), work_path(rows.sparkSession, "profile_statistics"))
    same = functools.reduce(operator.and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in (*keys, "feature")])
    return stats.join(_deciles(rows, stats, keys, features), same, "left").select(
        *keys, "feature", "count", "missing", F.coalesce("zeros", F.lit(0)).cast("long").alias("zeros"),
        "mean", "sd", "min", F.col("deciles")[DECILES.index(0.5)].alias("median"), "max", "deciles")


def approx_profile(bars: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per symbol over all stored rows: exact row count, distinct closes within 5% and the
    1st, 50th and 99th percentiles of close and volume within 1/accuracy in rank, all from
    bounded-size sketches that merge across tasks."""
    c = F.when(present("close"), F.col("close"))
    v = F.col("volume")
    qs = F.array(F.lit(0.01), F.lit(0.5), F.lit(0.99))
    return bars.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(c, 0.01).alias("distinct_close"),
        F.percentile_approx(c, qs, accuracy).alias("close_q"),
        F.percentile_approx(v, qs, accuracy).cast("array<bigint>").alias("volume_q"))


def profile_categorical(df: DataFrame, columns=("symbol", "source_file"), top: int = 10) -> DataFrame:
    """Distinct count, the ``top`` most frequent values (ties by code point) with counts, and
    mean length, for each text column."""
    parts = []
    for c in columns:
        vals = df.select(F.col(c).alias("value")).filter(F.col("value").isNotNull())
        counts = vals.groupBy("value").agg(F.count(F.lit(1)).alias("n"))
        ranked = counts.withColumn("_r", F.row_number().over(Window.orderBy(F.desc("n"), F.col("value").cast("binary"))))
        summary = ranked.agg(
            F.count(F.lit(1)).alias("distinct_count"),
            (F.sum(F.length("value") * F.col("n")) / F.sum("n")).alias("avg_length"),
            F.sort_array(F.collect_list(F.when(F.col("_r") <= top, F.struct("_r", "value", "n")))).alias("_t"))
        parts.append(summary.select(
            F.lit(c).alias("column"), "distinct_count", F.col("_t.value").alias("top_values"),
            F.col("_t.n").alias("top_counts"), "avg_length"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def histogram_density(series: DataFrame, bins: int = 20) -> DataFrame:
    """Per symbol: a ``bins``-bin histogram of close between its min and max (max in the last
    bin) and a Gaussian kernel density at each bin centre, Scott's bandwidth."""
    stats = series.groupBy("symbol").agg(F.min("close").alias("lo"), F.max("close").alias("hi"),
                                         F.count("close").alias("n"), F.stddev_samp("close").alias("s"))
    stats = stats.filter((F.col("n") >= 2) & (F.col("hi") > F.col("lo")))
    stats = stats.withColumn("h", F.col("s") * F.pow(F.col("n"), F.lit(-0.2)))
    j = series.select("symbol", "close").join(stats, "symbol")
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    b = F.least(F.floor((F.col("close") - F.col("lo")) / width), F.lit(bins - 1)).cast("int")
    counts = j.groupBy("symbol", b.alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    centres = j.select("symbol", "close", "lo", "hi", "h", "n",
                       F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    c = F.col("lo") + (F.col("bin") + 0.5) * width
    z = (c - F.col("close")) / F.col("h")
    kern = F.exp(-z * z / 2) / (F.col("h") * F.lit(math.sqrt(2 * math.pi)))
    dens = centres.groupBy("symbol", "bin", "lo", "hi").agg(F.avg(kern).alias("density"))
    lower = F.col("lo") + F.col("bin") * width
    upper = F.col("lo") + (F.col("bin") + 1) * width
    return dens.join(counts, ["symbol", "bin"], "left").select(
        "symbol", F.col("bin").cast("int").alias("bin"), lower.alias("lower"), upper.alias("upper"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"), "density")


def infer_schema(df: DataFrame, max_domain: int = 20) -> DataFrame:
    """type, required, presence and small string domains of every column.

    Distinct values are first estimated with HyperLogLog (one pass, no per-column copy of
    the rows); only columns whose estimate could be at most ``max_domain`` get their exact
    value sets collected, which is bounded because their cardinality is small."""
    spark = df.sparkSession
    strings = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    aggs = [F.count(F.lit(1)).alias("_n")]
    for f in df.schema.fields:
        aggs.append(F.count(F.col(f.name)).alias(f"_c_{f.name}"))
    for c in strings:
        aggs.append(F.approx_count_distinct(F.col(c), 0.01).alias(f"_d_{c}"))
    row = df.agg(*aggs).collect()[0]
    candidates = [c for c in strings if row[f"_d_{c}"] <= 2 * max_domain + 8]
    domains = {}
    if candidates:
        drow = df.agg(*[F.sort_array(F.collect_set(F.col(c).cast("binary"))).alias(c) for c in candidates]).collect()[0]
        domains = {c: [bytes(v).decode("utf-8") for v in drow[c]] for c in candidates
                   if len(drow[c]) <= max_domain}
    n = row["_n"]
    data = []
    for f in df.schema.fields:
        cnt = row[f"_c_{f.name}"]
        data.append((f.name, f.dataType.simpleString().upper(), cnt == n, (cnt / n) if n else None,
                     domains.get(f.name)))
    return spark.createDataFrame(data, "column STRING, type STRING, required BOOLEAN, presence DOUBLE, "
                                       "domain ARRAY<STRING>")


def schema_anomalies(schema: DataFrame, data: DataFrame) -> DataFrame:
    """Anomalies of ``data`` against a schema table (column, type, required, domain)."""
    spark = data.sparkSession
    sch = {r["column"]: r for r in schema.collect()}
    types = {f.name: f.dataType.simpleString().upper() for f in data.schema.fields}
    rows: list[tuple] = []
    for c in sch:
        if c not in types:
            rows.append((c, "missing_column", None))
    for c in types:
        if c not in sch:
            rows.append((c, "new_column", None))
    common = [c for c in sch if c in types]
    aggs = []
    for c in common:
        if sch[c]["type"] != types[c]:
            rows.append((c, "type", None))
        if sch[c]["required"]:
            aggs.append(F.sum(F.col(c).isNull().cast("long")).alias(f"_m_{c}"))
        dom = sch[c]["domain"]
        if dom is not None and types[c] == "STRING":
            aggs.append(F.sum((F.col(c).isNotNull() & ~F.col(c).isin(list(dom))).cast("long")).alias(f"_u_{c}"))
    if aggs:
        counts = data.agg(*aggs).collect()[0].asDict()
        for c in common:
            m = counts.get(f"_m_{c}")
            if m:
                rows.append((c, "missing_values", int(m)))
            u = counts.get(f"_u_{c}")
            if u:
                rows.append((c, "unseen_value", int(u)))
    return spark.createDataFrame(rows, "column STRING, anomaly STRING, rows BIGINT")


def compare_splits(rows: DataFrame, features=NUMERIC) -> DataFrame:
    """Train and test count, mean, population sd and missing share per feature."""
    long = long_numeric(rows.filter(F.col("split").isin("train", "test")), ("split",), features)
    ok = present("value")
    v = F.when(ok, F.col("value"))
    agg = long.groupBy("feature").agg(*[
        x for s in ("train", "test") for x in (
            F.count(F.when(F.col("split") == s, v)).alias(f"{s}_count"),
            F.avg(F.when(F.col("split") == s, v)).alias(f"{s}_mean"),
            F.stddev_pop(F.when(F.col("split") == s, v)).alias(f"{s}_sd"),
            (F.sum(((F.col("split") == s) & ~ok).cast("long"))
             / F.sum((F.col("split") == s).cast("long"))).alias(f"{s}_missing"))])
    return agg.select("feature", "train_count", "test_count", "train_mean", "test_mean", "train_sd", "test_sd",
                      "train_missing", "test_missing")


def linf_shares(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Shares of ``key`` on both sides (0 where absent) and their absolute gaps."""
    lt = left.groupBy(key).agg(F.count(F.lit(1)).alias("_l"))
    rt = right.groupBy(key).agg(F.count(F.lit(1)).alias("_r"))
    j = lt.join(rt, key, "full")
    w = Window.partitionBy()
    ls = F.coalesce(F.col("_l"), F.lit(0)) / F.sum("_l").over(w)
    rs = F.coalesce(F.col("_r"), F.lit(0)) / F.sum("_r").over(w)
    return j.select(key, F.abs(F.coalesce(ls, F.lit(0.0)) - F.coalesce(rs, F.lit(0.0))).alias("gap"))


def skew_linf(train_keys: DataFrame, serving_keys: DataFrame, key: str = "symbol",
              threshold: float = 0.001) -> DataFrame:
    """Largest gap in any key's share between two row sets (L-infinity distance)."""
    gaps = linf_shares(train_keys, serving_keys, key)
    top = gaps.orderBy(F.desc("gap"), F.col(key).cast("binary")).limit(1)
    return top.select(F.lit(key).alias("feature"), F.col("gap").alias("linf"),
                      (F.col("gap") > threshold).alias("anomaly"), F.col(key).alias("worst_symbol"))


def drift_linf(labelled: DataFrame, threshold: float = 0.001) -> DataFrame:
    """Largest change in any label's share between consecutive calendar years."""
    yl = labelled.filter(F.col("label").isNotNull()).select(F.year("ts").alias("year"), "label")
    counts = yl.groupBy("year", "label").agg(F.count(F.lit(1)).alias("n"))
    tot = counts.groupBy("year").agg(F.sum("n").alias("tot"))
    grid = tot.select("year", F.explode(F.array(F.lit(0), F.lit(1), F.lit(2))).alias("label"))
    shares = grid.join(counts, ["year", "label"], "left").join(tot, "year").select(
        "year", "label", (F.coalesce(F.col("n"), F.lit(0)) / F.col("tot")).alias("share"))
    prev = shares.select((F.col("year") + 1).alias("year"), "label", F.col("share").alias("prev"))
    j = shares.join(prev, ["year", "label"])
    return j.groupBy("year").agg(F.max(F.abs(F.col("share") - F.col("prev"))).alias("linf")).select(
        F.col("year").cast("int").alias("year"), "linf", (F.col("linf") > threshold).alias("anomaly"))


def drift_js(returns: DataFrame, lo: float = -0.1, hi: float = 0.1, bins: int = 40) -> DataFrame:
    """Jensen-Shannon divergence (bits) of one-bar returns between consecutive years, over
    ``bins`` equal bins on [lo, hi) plus one below and one at or above."""
    width = (hi - lo) / bins
    r = F.col("r")
    b = (F.when(r < lo, F.lit(0)).when(r >= hi, F.lit(bins + 1))
         .otherwise(F.least(F.lit(bins), F.floor((r - F.lit(lo)) / F.lit(width)) + 1))).cast("int")
    counts = returns.select(F.year("ts").alias("year"), b.alias("bin")).groupBy("year", "bin").agg(
        F.count(F.lit(1)).alias("n"))
    tot = counts.groupBy("year").agg(F.sum("n").alias("tot"))
    p = counts.join(tot, "year").select("year", "bin", (F.col("n") / F.col("tot")).alias("p"), "tot")
    q = p.select((F.col("year") + 1).alias("year"), "bin", F.col("p").alias("q"), F.col("tot").alias("tot_prev"))
    years = tot.select("year", F.col("tot").alias("rows_y")).join(
        tot.select((F.col("year") + 1).alias("year"), F.col("tot").alias("rows_prev")), "year")
    cells = p.select("year", "bin", "p").join(q.select("year", "bin", "q"), ["year", "bin"], "full")
    cells = cells.join(years.select("year"), "year")
    pp, qq = F.coalesce(F.col("p"), F.lit(0.0)), F.coalesce(F.col("q"), F.lit(0.0))
    m = (pp + qq) / 2

    def kl(x):
        return F.when(x > 0, x * F.log2(x / m)).otherwise(F.lit(0.0))

    js = cells.groupBy("year").agg(((F.sum(kl(pp)) + F.sum(kl(qq))) / 2).alias("js"))
    return js.join(years, "year").select(F.col("year").cast("int").alias("year"), "js", "rows_y", "rows_prev")
