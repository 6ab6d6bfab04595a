"""Session helpers: table paths and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: How intermediate tables are written. Prices and features take an eighth less room than with Spark's default, and less time.
COMPACT = {"compression": "zstd"}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). Without
    one, a local session gets a temporary folder, and jobs that write tables refuse to run on a
    cluster, because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    value = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not value and sc.master.split("[")[0] == "local":
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickwise-"))
        value = sc.getCheckpointDir()
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return value


def work_path(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of ``job``."""
    return os.path.join(checkpoint_dir(spark), "tickwise", job, uuid.uuid4().hex)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back, cutting its lineage."""
    df.write.mode("overwrite").options(**COMPACT).parquet(path)
    return df.sparkSession.read.parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers: zip it once per session and add it
    with ``addPyFile`` (a cluster would install the wheel instead)."""
    import shutil
    import tempfile

    sc = spark.sparkContext
    if sc.getConf().get("spark.tickwise.shipped", "false") == "true" or getattr(sc, "_tickwise_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = tempfile.mkdtemp(prefix="tickwise-pkg-")
    archive = shutil.make_archive(os.path.join(out, "tickwise"), "zip", root_dir=os.path.dirname(pkg_dir),
                                  base_dir="tickwise")
    sc.addPyFile(archive)
    sc._tickwise_shipped = True


def compute_partitions(spark: SparkSession) -> int:
    """Partitions for a stage that is heavy in CPU but light in bytes (the per-block pandas
    passes). Adaptive execution sizes shuffle partitions by bytes and would merge such a
    stage into a few tasks, so these stages repartition to a fixed count: the configured
    shuffle partitions, and at least two per core."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(configured, 2 * spark.sparkContext.defaultParallelism)
