"""Shared scratch space for jobs that write intermediate or report folders.

Jobs never use a machine-local temporary folder: they write below the folder the
cluster names in ``spark.checkpoint.dir``, which every executor can reach.
"""

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``.

    A local-mode session without one (a single machine, where every task sees the same
    disk) gets a fresh temporary folder; a cluster session without one is an error.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder and spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="orderlens-")
        spark.conf.set("spark.checkpoint.dir", folder)
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing else writes there."""
    return f"{shared_folder(spark)}/orderlens/{job}-{uuid.uuid4().hex}"


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in the shared
    checkpoint folder; later uses read the checkpoint instead of recomputing ``df``."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_folder(spark)}/rdd-checkpoints")
    return df.checkpoint(eager=True)


def stored(df):
    """``df`` written as Parquet to the shared folder and read back, for loops whose rounds join the result of the last.

    A checkpoint keeps the estimated size of its plan.  Each join multiplies such estimates, so after a dozen
    rounds the number alone fills the driver's memory.  Here the estimate is the size of the files.
    """
    path = new_run_folder(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def described(spark: SparkSession, text: str):
    """Label the Spark jobs started inside the block (shown in the event log), then
    restore the previous label; labels are per driver thread."""
    context = spark.sparkContext
    previous = context.getLocalProperty("spark.job.description")
    context.setJobDescription(text)
    try:
        yield
    finally:
        context.setJobDescription(previous)
