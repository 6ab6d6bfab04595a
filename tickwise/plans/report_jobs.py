"""Jobs over stored predictions, lineage records and run logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.columns import argmax_first, probs3_valid
from tickwise.operators import evaluation as ev
from tickwise.operators import lineage as lin
from tickwise.operators.labels import label_extrema as label_extrema_op
from tickwise.session import read_table, work_path
from tickwise.sources.bars import series


def scored(spark: SparkSession, root: str) -> DataFrame:
    """Latest valid scores joined to the extrema labels of the stored bars."""
    labels = label_extrema_op(series(read_table(spark, root, "bars")), keep=("symbol", "ts"))
    return ev.scored_rows(read_table(spark, root, "predictions"), labels)


def eval_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Examples and argmax accuracy per model and split."""
    return ev.accuracy_by_split(scored(spark, root))


def eval_log_loss(spark: SparkSession, root: str) -> DataFrame:
    """Mean cross-entropy per model and split."""
    return ev.log_loss_by_split(scored(spark, root))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Rows per model, true label and predicted label."""
    return ev.confusion(scored(spark, root))


def f1_weighted(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision, recall, F1 and the support-weighted F1."""
    return ev.f1_weighted(scored(spark, root))


def f1_thresholded(spark: SparkSession, root: str) -> DataFrame:
    """Micro F1 over one-hot cells at probability 0.5."""
    return ev.f1_thresholded(scored(spark, root))


def threshold_metrics(spark: SparkSession, root: str) -> DataFrame:
    """One-vs-rest counts and balanced accuracy per threshold 0.00 to 1.00."""
    return ev.threshold_metrics(scored(spark, root))


def baseline_report(spark: SparkSession, root: str) -> DataFrame:
    """Per class counts and the always-HOLD accuracy."""
    return ev.baseline_report(scored(spark, root))


def sliced_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Test accuracy overall and per symbol."""
    return ev.sliced_metrics(scored(spark, root))


def _lineage(spark: SparkSession, root: str):
    return (read_table(spark, root, "lineage_artifacts"), read_table(spark, root, "lineage_events"),
            read_table(spark, root, "lineage_executions"), read_table(spark, root, "lineage_types"))


def bless_model(spark: SparkSession, root: str) -> DataFrame:
    """The accuracy gate for every evaluated candidate model against its baseline."""
    arts, events, execs, types = _lineage(spark, root)
    cands = lin.evaluator_candidates(arts, events, execs, types)
    return ev.bless(cands, ev.test_accuracy(scored(spark, root)))


def publish_blessed(spark: SparkSession, root: str) -> DataFrame:
    """Test-split scores of blessed models only. When a shared work folder is configured the
    published rows are written there, and one push event per model is recorded beside them."""
    gate = bless_model(spark, root).filter("blessed").select("model_id")
    preds = read_table(spark, root, "predictions").filter(probs3_valid("probs"))
    latest = preds.groupBy("model_id", "symbol", "ts").agg(
        F.max_by(F.struct("probs", "split", "scored_at"), "scored_at").alias("_r"))
    rows = latest.select("model_id", "symbol", "ts", "_r.*").filter(F.col("split") == "test")
    out = rows.join(gate, "model_id", "left_semi").select(
        "model_id", "symbol", "ts", argmax_first("probs").alias("prediction"), "scored_at")
    base = work_path(spark, "published")
    out.write.mode("overwrite").parquet(f"{base}/rows")
    lin.push_events(gate, read_table(spark, root, "lineage_events")).write.mode("overwrite").parquet(f"{base}/push_events")
    out = spark.read.parquet(f"{base}/rows")
    return out


def latest_blessed(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol, the newest model a recorded blessing passed."""
    arts, events, execs, types = _lineage(spark, root)
    return lin.latest_blessed(arts, events, execs, types, read_table(spark, root, "node_properties"))


def list_artifacts(spark: SparkSession, root: str) -> DataFrame:
    """Artifacts with type names and shortened paths."""
    arts, _, _, types = _lineage(spark, root)
    return lin.list_artifacts(arts, types)


def node_properties(spark: SparkSession, root: str) -> DataFrame:
    """Every artifact and execution property as text."""
    return lin.property_values(read_table(spark, root, "node_properties"))


def upstream_artifacts(spark: SparkSession, root: str) -> DataFrame:
    """Artifacts one and two hops upstream of each pushed model."""
    arts, events, _, types = _lineage(spark, root)
    return lin.upstream_artifacts(arts, events, types)


def prunable_artifacts(spark: SparkSession, root: str) -> DataFrame:
    """Live artifacts whose files may be deleted, as no live published model depends on them."""
    arts, events, _, types = _lineage(spark, root)
    return lin.prunable_artifacts(arts, events, types, work_path(spark, "lineage_closure"))


def producer_execution(spark: SparkSession, root: str) -> DataFrame:
    """The execution that produced each artifact."""
    arts, events, execs, types = _lineage(spark, root)
    return lin.producer_execution(events, execs, types)


def trace_published_model(spark: SparkSession, root: str) -> DataFrame:
    """Pushed model back to its model, trainer run, examples and symbol."""
    arts, events, execs, types = _lineage(spark, root)
    return lin.trace_published(arts, events, execs, types, read_table(spark, root, "node_properties"))


def run_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Finished training runs ranked by final validation accuracy."""
    return lin.run_leaderboard(read_table(spark, root, "runs"), read_table(spark, root, "run_params"),
                               read_table(spark, root, "run_metrics"))
