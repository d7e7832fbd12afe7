"""Spark session settings the jobs are tuned for, and the shared work folder."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that matter at scale: adaptive execution re-plans joins from actual
# sizes (broadcasting only what turned out small), coalesces small shuffle
# partitions and splits skewed ones; streaming state lives in RocksDB, off the
# JVM heap; checkpoint files of unreferenced data are removed; timestamps are
# UTC throughout; a reply that repeats a key is valid JSON.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = None, app: str = "waymark", conf: dict = None) -> SparkSession:
    """Create or get a session with the recommended settings (plus ``conf``)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_root(spark: SparkSession):
    """The shared checkpoint folder named by the session, or None when there is none."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/") if root else None


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session.

    ``spark.checkpoint.dir`` (or a directory set with ``setCheckpointDir``) must
    name storage every executor can reach; jobs that cut lineage or keep state
    write there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job's state")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def keep(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder.

    Later steps read the stored rows, also after an executor is lost. A session in one
    process that names no folder gets a temporary one.
    """
    spark = df.sparkSession
    if shared_root(spark) is None and spark.sparkContext.master.startswith("local["):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="waymark-"))
    checkpoint_root(spark)
    return df.checkpoint(eager=True)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/waymark/{name}-{uuid.uuid4().hex}"
