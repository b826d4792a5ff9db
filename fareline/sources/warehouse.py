"""Where built tables live: Parquet folders under a shared root.

The root defaults to a folder inside the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), which every executor can reach.  Only on a local
master with no checkpoint folder configured is a private temporary folder
made and registered as the checkpoint folder.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up on a local master when missing."""
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if folder:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: configure a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="fareline-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


class Warehouse:
    """A set of named Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def in_session(cls, spark: SparkSession, name: str = "warehouse") -> Warehouse:
        return cls(spark, f"{shared_folder(spark)}/{name}")

    @classmethod
    def for_inputs(cls, spark: SparkSession, inputs_folder: str, name: str = "warehouse") -> Warehouse:
        """A warehouse of its own for the tables built from one input folder.

        Builds from different inputs never see each other's tables.
        """
        tag = hashlib.sha1(inputs_folder.rstrip("/").encode()).hexdigest()[:12]
        return cls(spark, f"{shared_folder(spark)}/{name}/{tag}")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        """True when the table has been written.

        A whole-table write leaves a commit marker; a table written by
        replacing partitions keeps only its partition folders, so a readable
        Parquet table there counts too.
        """
        try:
            self.spark.read.format("text").load(f"{self.path(table)}/_SUCCESS")
            return True
        except AnalysisException:
            pass
        try:
            self.spark.read.parquet(self.path(table))
            return True
        except AnalysisException:
            return False

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    def write(self, df: DataFrame, table: str, partition_by: Sequence[str] = (),
              dynamic: bool = False) -> DataFrame:
        """Write (replacing) a table and return it read back.

        With ``dynamic`` only the partitions present in ``df`` are replaced.
        """
        w = df.write.mode("overwrite").option("compression", "zstd")
        if partition_by:
            w = w.partitionBy(*partition_by)
        if dynamic:
            w = w.option("partitionOverwriteMode", "dynamic")
        w.parquet(self.path(table))
        return self.read(table)

    def write_counted(self, df: DataFrame, table: str, partition_by: Sequence[str] = (),
                      dynamic: bool = False) -> tuple[DataFrame, int]:
        """Write a table and also return its row count, observed during the write itself."""
        obs = Observation(f"rows_of_{table}")
        back = self.write(df.observe(obs, F.count(F.lit(1)).alias("rows")), table, partition_by, dynamic)
        return back, int(obs.get["rows"])
