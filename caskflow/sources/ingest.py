"""Load CSV files into tables, each file once.

Every top-level file whose name ends in ``.csv`` (lower case), or folder of CSV parts
so named, is loaded. Other suffixes and sub-folders are ignored; Spark's file listing also
skips empty files and names starting with ``_`` or ``.``. A target folder holds::

    TARGET/tables/TABLE/ATTEMPT/    the rows of one file
    TARGET/loads/                   one record per loaded file, written after its rows

Only recorded rows belong to a table, so a load that stops half-way leaves nothing behind
that readers see, and a rerun loads that file again. Each file is one distributed
read-and-write job; rows never pass through the driver, and the row count is observed
during the write rather than by a second pass.
"""

from __future__ import annotations

import re
import time
import uuid
from dataclasses import dataclass
from functools import reduce
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

# Cell texts that mean "missing", as common CSV readers treat them.
MISSING_TOKENS = ("", "NA", "N/A", "null", "NaN")

REPORT_SCHEMA = "table string, rows bigint, status string, error string, seconds double"

# A file that came again after it was loaded has a record without an attempt.
LOAD_SCHEMA = "table string, file string, delivery string, attempt string, rows bigint"

# Types tried in turn for a column without a declared type; text where none fits.
INFERRED_TYPES = ("bigint", "double", "date", "timestamp", "boolean")


@dataclass
class IngestResult:
    table: str
    rows: int
    status: str
    error: str | None
    seconds: float


def _plain_path(path: str) -> str:
    return urlparse(path).path.rstrip("/")


def list_csv_entries(spark: SparkSession, folder: str) -> dict[str, str]:
    """Top-level entries of ``folder`` named ``*.csv`` (lower case), as stem -> path.

    An entry is a CSV file or a folder of CSV part files, as Spark writes them. Only
    names are listed: the binary-file source is asked for the path column alone."""
    base = _plain_path(folder)
    try:
        listing = spark.read.format("binaryFile").load(f"{folder.rstrip('/')}/*.csv")
    except AnalysisException:
        return {}
    plain = F.regexp_replace("path", r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    top = F.split(F.substr(plain, F.lit(len(base) + 2)), "/")[0].alias("top")
    names = [r.top for r in listing.select(top).distinct().collect()]
    return {n[: -len(".csv")]: f"{folder.rstrip('/')}/{n}" for n in sorted(names) if n != ".csv"}


def _column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _inferred_types(texts: DataFrame) -> dict[str, str]:
    """The first type that every filled cell of a column can be read as."""
    fits = [
        F.coalesce(F.bool_and(_column(c).try_cast(t).isNotNull() | _column(c).isNull()), F.lit(False))
        for c in texts.columns
        for t in INFERRED_TYPES
    ]
    filled = [F.count(_column(c)) > 0 for c in texts.columns]
    found = texts.agg(F.array(*fits).alias("fits"), F.array(*filled).alias("filled")).first()
    types = {}
    for i, c in enumerate(texts.columns):
        of_column = found["fits"][i * len(INFERRED_TYPES) : (i + 1) * len(INFERRED_TYPES)]
        fitting = [t for t, fit in zip(INFERRED_TYPES, of_column, strict=True) if fit and found["filled"][i]]
        types[c] = fitting[0] if fitting else "string"
    return types


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read a headered CSV with doubled-quote escapes. Cells are read as text so every
    missing-value token becomes null, then cast to ``schema`` (or to inferred types)."""
    reader = (
        spark.read.option("header", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "FAILFAST")
        .option("multiLine", "true" if multi_line else "false")
    )
    raw = reader.option("inferSchema", "false").csv(path)
    nulled = raw.select(
        *[
            F.when(_column(c).isin(*MISSING_TOKENS), F.lit(None)).otherwise(_column(c)).alias(c)
            for c in raw.columns
        ]
    )
    types = {f.name: f.dataType for f in schema.fields} if schema else _inferred_types(nulled)
    return nulled.select(
        *[_column(c).cast(types[c]).alias(c) if c in types else _column(c) for c in raw.columns]
    )


def load_records(spark: SparkSession, target: str) -> DataFrame:
    """One row per file that was loaded into ``target`` or came again."""
    try:
        return spark.read.schema(LOAD_SCHEMA).parquet(f"{target.rstrip('/')}/loads")
    except AnalysisException:
        return spark.createDataFrame([], LOAD_SCHEMA)


def _record(spark: SparkSession, target: str, *values: str | int | None) -> None:
    record = spark.createDataFrame([values], LOAD_SCHEMA).coalesce(1)
    record.write.mode("append").parquet(f"{target.rstrip('/')}/loads")


def read_loaded(spark: SparkSession, target: str, table: str) -> DataFrame:
    """The rows of all files loaded into ``table``, matched by column name."""
    loads = load_records(spark, target).where((F.col("table") == table) & F.col("attempt").isNotNull())
    attempts = sorted(r.attempt for r in loads.select("attempt").collect())
    return spark.read.parquet(*[f"{target.rstrip('/')}/tables/{table}/{a}" for a in attempts])


def _load_file(
    spark: SparkSession, path: str, target: str, table: str, delivery: str, schema: T.StructType | None
) -> int:
    """Write the rows of one CSV file, then record it; returns the row count."""
    attempt = uuid.uuid4().hex
    seen = Observation(f"load_{attempt}")
    rows = read_csv(spark, path, schema).observe(seen, F.count(F.lit(1)).alias("rows"))
    rows.write.mode("errorifexists").parquet(f"{target.rstrip('/')}/tables/{table}/{attempt}")
    count = int(seen.get["rows"])
    _record(spark, target, table, path.rsplit("/", 1)[-1], delivery, attempt, count)
    return count


def ingest_csv_folder(
    spark: SparkSession,
    csv_folder: str,
    target: str,
    schemas: dict[str, T.StructType] | None = None,
) -> DataFrame:
    """Load each top-level CSV file into a table named after its stem and report, per file:
    table, rows, status ('loaded', 'skipped' or 'failed'), error and seconds.

    A table that ``target`` already has is left untouched and 'skipped'. A file that cannot
    be read or cast is 'failed', and the other files still load."""
    results: list[IngestResult] = []
    stored = {r.table for r in load_records(spark, target).select("table").distinct().collect()}
    for stem, path in list_csv_entries(spark, csv_folder).items():
        start = time.monotonic()
        rows, status, error = 0, "skipped", None
        if stem not in stored:
            try:
                rows = _load_file(spark, path, target, stem, _plain_path(csv_folder), (schemas or {}).get(stem))
                status = "loaded"
            except Exception as exc:  # one bad file must not stop the others
                status, error = "failed", str(exc).splitlines()[0]
        results.append(IngestResult(stem, rows, status, error, time.monotonic() - start))
    return spark.createDataFrame(
        [(r.table, r.rows, r.status, r.error, r.seconds) for r in results], REPORT_SCHEMA
    )


def append_delivery(
    spark: SparkSession, delivery: str, target: str, schemas: dict[str, T.StructType] | None = None
) -> None:
    """Append the files ``TABLE_NUMBER.csv`` of the folder ``delivery`` to their tables.

    A file whose name was loaded before adds nothing and is recorded as repeated. A rerun
    of a delivery that stopped goes on with the files that have no record yet. Without a
    declared schema, later files take the types of the stored table."""
    name = _plain_path(delivery)
    records = load_records(spark, target).select("table", "file", "delivery").collect()
    done = {r.file for r in records if r.delivery == name}
    loaded, tables = {r.file for r in records}, {r.table for r in records}
    for stem, path in list_csv_entries(spark, delivery).items():
        file, table = f"{stem}.csv", re.sub(r"_[0-9]+$", "", stem)
        if file in done:
            continue
        if file in loaded:
            _record(spark, target, table, file, name, None, 0)
            continue
        schema = (schemas or {}).get(table)
        if schema is None and table in tables:
            schema = read_loaded(spark, target, table).schema
        _load_file(spark, path, target, table, name, schema)
        tables.add(table)


def delivery_report(spark: SparkSession, target: str) -> DataFrame:
    """Per table: files loaded, repeated deliveries of a loaded file, and rows read back."""
    files = load_records(spark, target).groupBy("table").agg(
        F.count("attempt").alias("files"), F.count_if(F.col("attempt").isNull()).alias("repeated")
    )
    counts = [
        read_loaded(spark, target, r.table).agg(F.count(F.lit(1)).alias("rows")).withColumn("table", F.lit(r.table))
        for r in files.select("table").collect()
    ]
    if not counts:
        return files.withColumn("rows", F.lit(0).cast("long"))
    return files.join(reduce(DataFrame.unionByName, counts), "table")
