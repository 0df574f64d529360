"""Where jobs write their snapshots, checkpoints and delivery files.

Every job that writes takes a fresh folder under one root, so a snapshot being
read is never overwritten and a replayed run never clobbers an earlier one.
The root is, in order: the session setting ``spark.corpusflow.work.dir`` and the
cluster's ``spark.checkpoint.dir``. Either must name storage that the driver and
all executors share. Only a local session, where driver and executors are one
process, may leave both unset; it gets a new temporary folder that is then also
registered as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "spark.corpusflow.work.dir"
DELIVERY_DIR_CONF = "spark.corpusflow.delivery.dir"


def work_root(spark: SparkSession) -> str:
    root = spark.conf.get(WORK_DIR_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.conf.get("spark.master", "")
        if master != "local" and not master.startswith("local["):
            raise ValueError(f"set {WORK_DIR_CONF} or spark.checkpoint.dir to a folder that driver and executors share")
        root = tempfile.mkdtemp(prefix="corpusflow-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used: ``<root>/corpusflow/<job>/run-<uuid>``."""
    return f"{work_root(spark)}/corpusflow/{job}/run-{uuid.uuid4().hex}"


def delivery_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.corpusflow.delivery.dir``, which later runs add to, or else a fresh one."""
    return spark.conf.get(DELIVERY_DIR_CONF, None) or new_run_dir(spark, "delivery")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable, keeping a directory the cluster already names."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{work_root(spark)}/corpusflow/checkpoints")


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written once as a Parquet table under the work root and read back.

    Used where an expensive parsed intermediate feeds several branches of a
    plan, which would otherwise each parse the input again. The table cuts the
    lineage, survives lost executors, and lets each later read prune to the
    columns it needs.
    """
    return _written(df, new_run_dir(df.sparkSession, "materialized"))


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Intermediate tables of one run, deleted together once its final table is written.

    ``with Scratch(spark, "job") as scratch`` gives ``scratch.table(df)``, which works
    like ``materialize``. Nothing lazy that reads these tables may leave the block.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.path, self.count = spark, new_run_dir(spark, job), 0

    def __enter__(self) -> Scratch:
        return self

    def table(self, df: DataFrame) -> DataFrame:
        self.count += 1
        return _written(df, f"{self.path}/{self.count}")

    def __exit__(self, *_: object) -> None:
        delete_own(self.spark, self.path)


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run made with ``new_run_dir``, on whatever file system it lies."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark._jsc.hadoopConfiguration()).delete(where, True)
