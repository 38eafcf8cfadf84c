"""Session settings and the shared work folder.

Jobs that write intermediate or final tables put them under the folder the
cluster names in ``spark.checkpoint.dir``; that folder must be visible to every
executor (HDFS, S3, a shared mount), so it is also where lineage is cut.
"""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# Settings every job here expects: adaptive execution re-plans joins and
# partition counts from runtime sizes, and splits skewed join partitions (one
# member, business or movie can carry a large share of all rows).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state (per-pair ratings, seen post ids) can outgrow memory;
    # RocksDB keeps it on local disk and checkpoints it incrementally.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Checkpointed tables (graph edges, id maps) are dropped by Spark once the
    # DataFrames that use them are gone, instead of piling up.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "plexus", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or fetch a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, so that Python tasks can import it.

    The jobs that run Python in tasks call this themselves; later calls in the
    same application do nothing.
    """
    context, package = spark.sparkContext, Path(__file__).resolve().parent
    name = f"{package.name}.zip"
    if name in context._python_includes:
        return
    archive = Path(tempfile.mkdtemp(prefix=f"{package.name}-")) / name
    with zipfile.ZipFile(archive, "w") as out:
        for module in package.rglob("*.py"):
            out.write(module, module.relative_to(package.parent))
    context.addPyFile(str(archive))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when it is unset: a machine-local default would break on a cluster.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir() or root
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one job run."""
    return f"{checkpoint_root(spark)}/plexus-{name}-{uuid.uuid4().hex[:12]}"


def write_parquet_once(df: DataFrame, path: str) -> None:
    """Write ``df`` to ``path`` unless an earlier attempt already completed it.

    Streaming micro-batches are replayed after a failure with the same input. An
    attempt writes to a hidden folder of its own beside ``path`` and takes its
    name when it is complete, so readers see all of a batch or nothing, and
    what a dead attempt left is never read. Nothing is deleted.
    """
    spark = df.sparkSession
    parent, _, name = path.rstrip("/").rpartition("/")
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(target):
        return
    attempt = f"{parent}/_attempts/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(attempt)
    if not files.rename(spark._jvm.org.apache.hadoop.fs.Path(attempt), target):
        raise OSError(f"could not rename {attempt} to {path}")
