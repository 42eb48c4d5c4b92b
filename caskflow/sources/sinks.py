"""Versioned, validated storage of the vendor-by-brand summary.

A summary location holds every written version and a commit log::

    LOCATION/versions/version=V/    one folder per build, never rewritten
    LOCATION/commits/               one row per build: figures, checks, accepted

A build writes its new version in one pass, checks the written copy (repeated or null
keys, text over the stored width) and then appends its commit row. Readers take the
newest accepted version, so a failed or rejected build never replaces the last good
table, and nothing is deleted.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F

from caskflow.schemas import SUMMARY, SUMMARY_KEY, TEXT_WIDTH
from caskflow.session import work_dir

COMMIT_SCHEMA = (
    "version string, rows bigint, key_violations bigint, long_text bigint, "
    "volume_failures bigint, seconds double, accepted boolean"
)


class SummaryRejected(RuntimeError):
    """A strict build found key violations or over-long text."""


def summary_location(spark: SparkSession, folder: str) -> str:
    """Where the summary of the raw tables in ``folder`` is stored, the same in every run."""
    name = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]
    return f"{work_dir(spark)}/caskflow/vendor_summary/{name}"


def _new_version() -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def conform(summary: DataFrame) -> DataFrame:
    """Cast to the stored schema, column by column, in table order."""
    return summary.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SUMMARY.fields])


def store_summary(
    spark: SparkSession,
    summary: DataFrame,
    location: str,
    volume_failures: DataFrame | None = None,
    strict: bool = False,
) -> Row:
    """Write ``summary`` as a new version at ``location`` and commit it.

    Returns the commit row: version, rows written, key violations, values longer
    than the text width, price-list volumes that are not numbers (when
    ``volume_failures`` is given), seconds taken and whether it was accepted. With
    ``strict`` a build with violations is recorded as rejected and raises."""
    start = time.monotonic()
    version = _new_version()
    path = f"{location}/versions/version={version}"
    written = Observation(f"summary_{version}")
    conform(summary).observe(written, F.count(F.lit(1)).alias("rows")).write.mode(
        "errorifexists"
    ).parquet(path)
    rows = int(written.get["rows"])
    stored = spark.read.parquet(path)
    too_long = (F.length("VendorName") > TEXT_WIDTH) | (F.length("Description") > TEXT_WIDTH)
    # One pass over the written copy: per key, its row count and over-long values.
    per_key = stored.groupBy(*SUMMARY_KEY).agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(too_long).alias("_long")
    )
    has_null = F.col(SUMMARY_KEY[0]).isNull() | F.col(SUMMARY_KEY[1]).isNull()
    figures = [
        F.count_if((F.col("_rows") > 1) | has_null).alias("violations"),
        F.coalesce(F.sum("_long"), F.lit(0)).alias("long_text"),
    ]
    if volume_failures is not None:
        figures.append(volume_failures.agg(F.count(F.lit(1))).scalar().alias("bad_volumes"))
    checked = per_key.agg(*figures).first()
    violations, long_text = int(checked["violations"]), int(checked["long_text"])
    bad_volumes = int(checked["bad_volumes"]) if volume_failures is not None else None
    accepted = not (strict and (violations or long_text))
    commit = Row(
        version=version,
        rows=rows,
        key_violations=violations,
        long_text=long_text,
        volume_failures=bad_volumes,
        seconds=time.monotonic() - start,
        accepted=accepted,
    )
    spark.createDataFrame([commit], COMMIT_SCHEMA).write.mode("append").parquet(
        f"{location}/commits"
    )
    if not accepted:
        raise SummaryRejected(
            f"summary {version}: {violations} key violations, {long_text} over-long values"
        )
    return commit


def read_version(spark: SparkSession, location: str, version: str) -> DataFrame:
    """One stored version of the summary."""
    return spark.read.schema(SUMMARY).parquet(f"{location}/versions/version={version}")


def current_version(spark: SparkSession, location: str) -> str:
    """The newest accepted version at ``location``."""
    row = (
        spark.read.schema(COMMIT_SCHEMA)
        .parquet(f"{location}/commits")
        .where("accepted")
        .agg(F.max("version").alias("v"))
        .first()
    )
    if row is None or row["v"] is None:
        raise FileNotFoundError(f"no accepted summary at {location}")
    return row["v"]


def read_summary(spark: SparkSession, location: str) -> DataFrame:
    """The current stored summary."""
    return spark.read.schema(SUMMARY).parquet(
        f"{location}/versions/version={current_version(spark, location)}"
    )


def summary_versions(spark: SparkSession, location: str) -> DataFrame:
    """Every build in the commit log, refused ones too: version (1 for the oldest), rows,
    key_violations and accepted. The log has one row per build."""
    order = Window.orderBy("stamp")
    return (
        spark.read.schema(COMMIT_SCHEMA)
        .parquet(f"{location}/commits")
        .withColumnRenamed("version", "stamp")
        .select(F.row_number().over(order).cast("long").alias("version"), "rows", "key_violations", "accepted")
    )


def write_quarantine(df: DataFrame, location: str) -> str:
    """Append rejected rows to a quarantine table under a new batch folder; returns it."""
    path = f"{location}/batch={_new_version()}"
    df.write.mode("errorifexists").parquet(path)
    return path
