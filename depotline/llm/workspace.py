"""Intermediate tables of one job, in the shared folder that the cluster names for checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depotline.session import run_folder


class Workspace:
    """Writes intermediate results as Parquet under a new folder of this job and reads them back.

    A table read back has a short plan and survives lost executors.  Tables
    that nothing reads any more can be discarded; the rest stay for the lazy
    result and go when the cluster clears its checkpoint folder.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = run_folder(spark, job)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def discard(self, name: str) -> None:
        """Remove a table that this workspace wrote."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
