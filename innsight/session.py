"""A SparkSession configured the way the jobs expect.

The jobs run on any session; this helper only sets what they rely on:
UTC session time (timestamps carry no zone), adaptive execution with skew-join
splitting (hot guests and rooms), and Arrow for the few pandas steps.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def build_session(
    master: str | None = None,
    app_name: str = "innsight",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for k, v in settings.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    local_defaults(spark)
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    A cluster session must name one. A local-mode session without one (a
    laptop, a test) gets a fresh temporary folder, since there every task
    runs on this machine."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set: point it at a folder shared by all executors")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="innsight-checkpoints-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back: cuts the
    lineage and pins results computed from sampled or nondeterministic steps.
    Survives executor loss, unlike a cached or locally checkpointed copy."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def local_defaults(spark: SparkSession) -> None:
    """In local mode, size shuffles to the local cores when the user left
    ``spark.sql.shuffle.partitions`` at Spark's default: 200 partitions for a
    few cores mostly buys task overhead (and 200 state stores per streaming
    aggregation). A cluster session keeps whatever it was given."""
    sc = spark.sparkContext
    key = "spark.sql.shuffle.partitions"
    if not sc.master.startswith("local") or sc.getConf().contains(key):
        return
    if spark.conf.get(key) == "200":
        spark.conf.set(key, str(max(1, sc.defaultParallelism)))
