"""Loading a folder of CSV files into tables."""

import os
import tempfile

from pyspark.sql import types as T

from caskflow.sources.ingest import append_delivery, delivery_report, ingest_csv_folder, read_loaded

SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
     T.StructField("amount", T.DecimalType(15, 4))]
)


def _write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def _report(df):
    return {r.table: (r.rows, r.status) for r in df.collect()}


def test_empty_folder(spark):
    src = tempfile.mkdtemp()
    assert ingest_csv_folder(spark, src, tempfile.mkdtemp()).count() == 0


def test_only_top_level_lower_case_csv(spark):
    src, dst = tempfile.mkdtemp(), tempfile.mkdtemp()
    body = "id,name,amount\n1,x,2.5\n"
    _write(src, "a.csv", body)
    _write(src, "b.CSV", body)
    _write(src, "notes.txt", body)
    _write(src, "sub/c.csv", body)
    assert _report(ingest_csv_folder(spark, src, dst, {"a": SCHEMA})) == {"a": (1, "loaded")}


def test_quoting_and_missing_tokens(spark):
    src, dst = tempfile.mkdtemp(), tempfile.mkdtemp()
    # Quoting and missing-value cases, made up for the test.
    _write(src, "t.csv", 'id,name,amount\n1,"say ""hi"", ok",NA\n2,  padded  ,N/A\n3,null,\n4,NaN,7\n')
    ingest_csv_folder(spark, src, dst, {"t": SCHEMA})
    rows = sorted(read_loaded(spark, dst, "t").collect())
    assert [r.name for r in rows] == ['say "hi", ok', "  padded  ", None, None]
    assert [r.amount for r in rows][:3] == [None, None, None] and float(rows[3].amount) == 7.0


def test_existing_table_skipped_and_bad_file_fails(spark):
    src, dst = tempfile.mkdtemp(), tempfile.mkdtemp()
    _write(src, "good.csv", "id,name,amount\n1,x,2.5\n2,y,3\n")
    # A deliberately malformed file, made up for the test.
    _write(src, "bad.csv", "id,name,amount\n1,x,not-a-number\n")
    first = _report(ingest_csv_folder(spark, src, dst, {"good": SCHEMA, "bad": SCHEMA}))
    assert first == {"good": (2, "loaded"), "bad": (0, "failed")}
    _write(src, "bad.csv", "id,name,amount\n1,x,4\n")
    second = _report(ingest_csv_folder(spark, src, dst, {"good": SCHEMA, "bad": SCHEMA}))
    assert second["good"] == (0, "skipped")
    assert read_loaded(spark, dst, "good").count() == 2


def test_rows_without_a_record_are_loaded_again(spark):
    src, dst = tempfile.mkdtemp(), tempfile.mkdtemp()
    _write(src, "a.csv", "id,name,amount\n1,x,2.5\n2,y,3\n")
    # What a load leaves that stops before its record: some rows of the file.
    spark.createDataFrame([(1, "x", None)], SCHEMA).write.parquet(f"{dst}/tables/a/stopped")
    assert _report(ingest_csv_folder(spark, src, dst, {"a": SCHEMA})) == {"a": (2, "loaded")}
    assert read_loaded(spark, dst, "a").count() == 2


def test_types_are_inferred_past_missing_tokens(spark):
    src, dst = tempfile.mkdtemp(), tempfile.mkdtemp()
    _write(src, "t.csv", "id,unit.price,day,note,none\n1,N/A,2026-01-02,NA,\n2,2.5,null,7 up,NaN\n")
    ingest_csv_folder(spark, src, dst)
    types = dict(read_loaded(spark, dst, "t").dtypes)
    assert types == {"id": "bigint", "unit.price": "double", "day": "date", "note": "string", "none": "string"}


def test_deliveries_append_each_file_once(spark):
    first, second, dst = tempfile.mkdtemp(), tempfile.mkdtemp(), tempfile.mkdtemp()
    _write(first, "t_1.csv", "id,name,amount\n1,x,2.5\n1,x,2.5\n")
    _write(second, "t_1.csv", "id,name,amount\n1,x,2.5\n1,x,2.5\n")
    _write(second, "t_2.csv", "amount,id,name\n4,2,y\n")
    for delivery in (first, second, second):
        append_delivery(spark, delivery, dst, {"t": SCHEMA})
    assert [tuple(r) for r in delivery_report(spark, dst).collect()] == [("t", 2, 1, 3)]
    rows = read_loaded(spark, dst, "t").select("id", "name", "amount").collect()
    assert sorted((r.id, r.name, float(r.amount)) for r in rows) == [(1, "x", 2.5), (1, "x", 2.5), (2, "y", 4.0)]
