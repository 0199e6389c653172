"""Spark session settings and the shared work folder."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the screening jobs are tuned for. AQE re-plans joins from runtime
# sizes (broadcasting small sides, splitting skewed partitions) and merges
# small shuffle partitions; timestamps are read and bucketed in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session configured for the screening jobs (used by tools and tests)."""
    builder = (
        SparkSession.builder.master(master)
        .appName("offersieve")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session
    without one gets a fresh temporary folder; a cluster must name a shared
    folder, since executors may be lost and a machine-local path would go
    with them.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = spark.sparkContext.getCheckpointDir() or tempfile.mkdtemp(prefix="offersieve-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and read it from there.

    Used for intermediates that several parts of a plan consume: without it
    each consumer would re-derive them from the raw input. A reliable
    checkpoint (not a local one) survives the loss of the executor that
    computed it.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str, by: tuple[str, ...] = (), compression: str = "snappy") -> DataFrame:
    """Write ``df`` once as Parquet in the shared work folder and read it back.

    Later readers scan only the columns they need, the plan starts anew at
    the written table, and a lost executor costs no recomputation. With ``by``
    the table is partitioned by these columns; rows are rebalanced first, so a
    partition is one file, or several if it is very large. ``compression`` can be
    ``zstd`` for tables full of digests, which then take about half the room.
    """
    path = run_dir(df.sparkSession, name)
    read = df.sparkSession.read.schema(df.schema)
    if not by:
        df.write.parquet(path, compression=compression)
        return read.parquet(path)
    df.hint("rebalance", *by).write.partitionBy(*by).parquet(path, compression=compression)
    return read.parquet(path).select(df.columns)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor.

    Jobs that run Python on executors (``applyInPandas``, ``mapInArrow``)
    reference functions of this package. It is zipped once into a temporary
    folder of the driver, from which ``addPyFile`` hands it to every executor.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="offersieve-package-"), "offersieve")
    archive = shutil.make_archive(target, "zip", os.path.dirname(root), os.path.basename(root))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the work folder for one run of ``job``."""
    return f"{work_dir(spark).rstrip('/')}/{job}/{uuid.uuid4().hex}"


class Workspace:
    """Tables that one run of a job writes for itself and can remove once its later steps no longer read them."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = run_dir(spark, job)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as the table ``name`` and read it back."""
        df.write.parquet(f"{self.root}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{name}")

    def drop(self, *names: str) -> None:
        """Remove tables that ``keep`` wrote."""
        jvm = self.spark._jvm
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
