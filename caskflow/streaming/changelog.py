"""Change-log sink for streaming aggregates and its readers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from caskflow.schemas import RAW_SCHEMAS
from caskflow.sources.tables import table_path

EPOCH = "batch_id"


def read_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Stream the Parquet files of raw table ``table`` arriving in ``folder``.

    ``file_glob`` picks the table's files when the folder holds other tables too (for
    example ``"retail_sales.parquet"``); a landing folder of one table needs none."""
    reader = spark.readStream.format("parquet").schema(RAW_SCHEMAS[table])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def read_table_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Stream a stored table, ``folder/NAME.parquet``, be it one file or a folder of part
    files. Only the first file's name is looked at, not its content."""
    path = table_path(folder, table)
    first = spark.read.format("binaryFile").load(path).select("path").first()
    if first and first["path"].endswith(f"/{table}.parquet"):
        return read_stream(spark, folder, table, file_glob=f"{table}.parquet")
    return read_stream(spark, path, table)


def append_batch(batch: DataFrame, batch_id: int, sink: str) -> None:
    """Append one micro-batch's rows to the change log, in a folder of its own id."""
    tagged = batch.withColumn(EPOCH, F.lit(batch_id).cast("long"))
    tagged.write.mode("append").partitionBy(EPOCH).parquet(sink)


def start_update_stream(
    aggregated: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Run a streaming aggregation in update mode, appending each micro-batch's changed
    groups (with their new totals) to the change log at ``sink``."""
    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: append_batch(batch, batch_id, sink))
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _newest_snapshot(spark: SparkSession, snapshots: str | None) -> int | None:
    """Micro-batch id up to which the newest snapshot is complete, if any. Only the
    partition folder names are read."""
    if not snapshots:
        return None
    try:
        return spark.read.parquet(snapshots).agg(F.max(EPOCH)).first()[0]
    except AnalysisException:
        return None


def _changes(spark: SparkSession, sink: str, snapshots: str | None, upto: int | None = None) -> DataFrame:
    """Rows of the newest snapshot plus the log rows written after it (up to ``upto``)."""
    log = spark.read.parquet(sink)
    base = _newest_snapshot(spark, snapshots)
    if upto is not None:
        log = log.where(F.col(EPOCH) <= upto)
    if base is None:
        return log
    snap = spark.read.parquet(f"{snapshots}/{EPOCH}={base}").withColumn(EPOCH, F.lit(base).cast("long"))
    return log.where(F.col(EPOCH) > base).unionByName(snap)


def latest_per_key(
    spark: SparkSession, sink: str, keys: Sequence[str], snapshots: str | None = None
) -> DataFrame:
    """Current totals: for each key, the row written by the newest micro-batch. With
    ``snapshots`` (see :func:`compact`) only the log written after the newest snapshot
    is read; the log is partitioned by micro-batch, so older folders are skipped."""
    log = _changes(spark, sink, snapshots)
    values = [c for c in log.columns if c not in keys and c != EPOCH]
    newest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(EPOCH)).alias("_row")
    )
    return newest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def compact(spark: SparkSession, sink: str, keys: Sequence[str], snapshots: str) -> int:
    """Fold the change log into a new snapshot of the current totals and return the
    micro-batch id it covers. Later reads start from it; nothing is deleted."""
    upto = spark.read.parquet(sink).agg(F.max(EPOCH)).first()[0]
    log = _changes(spark, sink, snapshots, upto)
    values = [c for c in log.columns if c not in keys and c != EPOCH]
    current = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(EPOCH)).alias("_row"))
    current.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values]).write.mode(
        "errorifexists"
    ).parquet(f"{snapshots}/{EPOCH}={upto}")
    return upto


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
