"""Cutting lineage in storage that every executor can reach."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from waymark.session import shared_root


def prepare_storage(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A session in one process that names none gets a temporary folder. On a
    cluster the setting is needed, since executors don't share local disks.
    """
    root = shared_root(spark)
    if root:
        return root
    if not spark.sparkContext.master.startswith("local["):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="waymark-llm-"))
    return shared_root(spark)


def pin(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder.

    Later steps read the stored rows: they survive the loss of an executor, and
    values that depend on how rows were partitioned can't change.
    """
    prepare_storage(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame) -> DataFrame:
    """Like ``pin``, but packed: for wide rows or texts, which a checkpoint keeps as large as they are in memory."""
    path = f"{prepare_storage(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
