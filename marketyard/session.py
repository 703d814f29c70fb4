"""Where jobs keep their intermediate and output data.

Lineage is cut with reliable checkpoints in the shared folder named by ``spark.checkpoint.dir``.
That setting is read from the session; only a local session without it gets a fresh folder of its
own, so cluster jobs never fall back to a machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "marketyard.work.dir"
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Most bytes of rows that are sent to a Python worker at once.
BATCH_BYTES = 8 << 20


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set up from ``spark.checkpoint.dir`` when needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="marketyard-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession) -> str:
    """Root for staged tables and warehouses: ``marketyard.work.dir``, else beside the checkpoints."""
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/marketyard-work"


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder no earlier run has used, for one job's outputs."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, label: str) -> DataFrame:
    """The rows, stored in a new folder of the work folder, so that nothing before them is computed again."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def send_small_batches(spark: SparkSession) -> None:
    """Have the session send rows to Python workers in batches of about ``BATCH_BYTES``.

    Spark's own limit is many thousand rows, tens of MB of text. An executor holds several such batches for each of its cores,
    beside those of the workers.
    """
    spark.conf.set(BATCH_BYTES_CONF, str(BATCH_BYTES))
