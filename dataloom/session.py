"""Session helpers: building a session, loading named tables, and finding shared storage."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "dataloom", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the library's jobs assume.

    Session time zone UTC, adaptive execution on (runtime coalescing, skew-join splitting and
    broadcast conversion), and the web UI off. Extra ``conf`` entries override the defaults.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def load_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``{base}/{name}.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def shared_root(spark: SparkSession) -> str:
    """The cluster-shared folder for job outputs and lineage cuts.

    Uses the ``spark.checkpoint.dir`` setting, or the checkpoint folder already set on the
    context. Only a local-mode session with neither gets a fresh temporary folder of its own,
    because a machine-local folder is not visible to executors on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = current.rsplit("/", 1)[0]
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="dataloom-")
        spark.sparkContext.setCheckpointDir(root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared root; never reused across runs."""
    return f"{shared_root(spark)}/dataloom/{job}/run-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe name unique to this run."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` after a round trip through Parquet in the shared folder.

    Later steps start from the files: nothing upstream runs twice, and a lost executor costs
    only the tasks it was running. The files stay for the readers of the result.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
