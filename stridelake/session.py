"""Job state and intermediate tables in the cluster's shared folder.

Jobs that keep state (the sync outbox and ledger, the activity store, stream
checkpoints) or cut their lineage write below the folder that
``spark.checkpoint.dir`` names. Set it when the session is built: every
executor and the driver must be able to read it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder for job state and lineage cuts."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder when building the Spark session")
    return configured.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/stridelake/{job}/{uuid.uuid4().hex}"


class Scratch:
    """Intermediate tables of one run.

    A saved table cuts the lineage: whatever is derived from it reads files
    that every executor can reach, so a lost executor costs a re-read and no
    recomputation. ``drop`` removes tables that this object wrote, once
    nothing reads them any more.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = run_dir(spark, job)
        self.paths: dict[str, str] = {}

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` under ``name`` and return the written table."""
        self.paths[name] = f"{self.root}/{name}"
        df.write.parquet(self.paths[name])
        return self.spark.read.schema(df.schema).parquet(self.paths[name])

    def drop(self, *names: str) -> None:
        """Remove saved tables; all of them when no name is given."""
        jvm = self.spark._jvm
        for name in names or tuple(self.paths):
            path = jvm.org.apache.hadoop.fs.Path(self.paths.pop(name))
            path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
