"""Table listings, appends, clustered copies and the versioned summary store."""

import re
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F
from caskflow.plans.summary import vendor_summary
from caskflow.sources import catalog, layout, sinks
from caskflow.sources.tables import load_tables


def test_append_by_name(spark):
    loc = tempfile.mkdtemp() + "/t"
    catalog.create_table(spark.createDataFrame([(1, "a")], "id long, name string"), loc)
    catalog.append_table(spark, spark.createDataFrame([("b", 2)], "name string, id int"), loc)
    assert sorted(tuple(r) for r in spark.read.parquet(loc).collect()) == [(1, "a"), (2, "b")]
    with pytest.raises(ValueError):
        catalog.append_table(spark, spark.createDataFrame([(3,)], "other int"), loc)
    with pytest.raises(Exception):
        catalog.create_table(spark.createDataFrame([(1, "a")], "id long, name string"), loc)


def test_clustered_copies_keep_every_row(spark, sf0001):
    t = load_tables(spark, sf0001)
    names = layout.write_clustered(spark, t, tempfile.mkdtemp(), "clustered_test_", num_buckets=4)
    for name, df in t.by_name().items():
        copy = spark.table(names[name])
        assert copy.exceptAll(df).count() == 0 and df.exceptAll(copy).count() == 0


def test_buckets_have_few_files(spark, sf0001):
    location = tempfile.mkdtemp()
    layout.write_clustered(spark, load_tables(spark, sf0001), location, "clustered_files_", num_buckets=4)
    for name in layout.JOIN_KEYS:
        files = Counter(re.search(r"_(\d{5})\.", f)[1] for f in spark.read.parquet(f"{location}/{name}").inputFiles())
        assert len(files) <= 4 and max(files.values()) <= layout.WRITERS


def test_summary_store_keeps_last_good_version(spark, sf0001):
    loc = tempfile.mkdtemp()
    s = vendor_summary(load_tables(spark, sf0001))
    first = sinks.store_summary(spark, s, loc)
    assert first.accepted and first.rows == s.count()
    doubled = s.unionByName(s.limit(1))
    with pytest.raises(sinks.SummaryRejected):
        sinks.store_summary(spark, doubled, loc, strict=True)
    assert sinks.current_version(spark, loc) == first.version
    assert sinks.read_summary(spark, loc).count() == first.rows
    assert spark.read.parquet(f"{loc}/commits").where(~F.col("accepted")).count() == 1
