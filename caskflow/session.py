"""Session construction and the shared work folder.

Jobs that must cut lineage or keep state (streams, stored summaries, staged copies)
write under the folder the cluster names in ``spark.checkpoint.dir``. The folder is read
from the session; :func:`build_session` only fills it in when it is unset.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that suit these jobs at any size: adaptive execution re-plans joins and
# shuffle partition counts from runtime sizes and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None,
    app_name: str = "caskflow",
    conf: dict[str, str] | None = None,
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` applied.

    ``checkpoint_dir`` is used only when the cluster configuration names none.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; fails when it is unset."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach"
        )
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder under the work folder for one run of ``purpose``."""
    return f"{work_dir(spark)}/caskflow/{purpose}-{uuid.uuid4().hex[:16]}"


def materialize(spark: SparkSession, df, purpose: str):
    """Write ``df`` once as Parquet under a fresh work folder and read it back.

    Used where a result feeds several passes: the passes read the stored copy instead of
    recomputing it, and the lineage back to the inputs is cut, so a lost executor costs
    a re-read rather than a recomputation."""
    path = new_run_dir(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
