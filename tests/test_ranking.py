"""Full rankings keep every row, whatever the number of partitions."""

import pytest
from pyspark.sql import functions as F

from caskflow.operators.ranking import global_rank


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_ranks_have_no_gaps_or_repeats(spark, coalesce):
    rows = 150_000
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        # A column that is not sorted on makes rows of uneven size.
        df = spark.range(rows).select(
            F.xxhash64("id").alias("key"), F.repeat(F.lit("x"), (F.col("id") % 90).cast("int")).alias("other")
        )
        ranked = global_rank(df.repartition(16), [F.col("key").asc()])
        found = ranked.agg(F.count("*"), F.countDistinct("rank"), F.min("rank"), F.max("rank"), F.countDistinct("key")).first()
        assert tuple(found) == (rows, rows, 1, rows, rows)
        assert ranked.orderBy("rank").limit(1).first()["key"] == df.agg(F.min("key")).first()[0]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
