"""Session helpers: local sessions for development and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on.  AQE re-plans joins and partition counts from
# runtime statistics, which is how small aggregated sides get broadcast only
# after their real size is known.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "liftkit") -> SparkSession:
    """A local session for development and tests (no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (it is where lineage is cut and where jobs
    keep their outputs by default).  Only a local-mode session without the
    setting gets a fresh temporary folder, which is then registered on the
    context so that ``DataFrame.checkpoint`` works too.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="liftkit-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def lasting_root(spark: SparkSession) -> str:
    """Where results for later sessions go: ``spark.checkpoint.dir`` itself.

    ``checkpoint_root`` is a folder of this session alone; it is used where the
    setting is missing.
    """
    return (spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)).rstrip("/")


def fresh_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one job's outputs."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    This cuts the lineage like a checkpoint does, survives lost executors, and
    gives Spark the real size of the table when it plans the next join.
    """
    path = fresh_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def existing_paths(spark: SparkSession, paths: list[str]) -> list[str]:
    """Those of ``paths`` that exist, in any file system Spark can reach."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for path in paths:
        place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        if place.getFileSystem(conf).exists(place):
            found.append(path)
    return found


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The existing paths that match a pattern with ``*``, in any file system Spark can reach."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(place)
    return [status.getPath().toString() for status in found or []]
