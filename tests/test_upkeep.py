"""Incremental summary upkeep equals a full build and never applies a batch twice."""

import tempfile

from pyspark.sql import functions as F

from caskflow.plans.summary import vendor_summary
from caskflow.sources.tables import ProcurementTables, load_tables
from caskflow.streaming.upsert import SummaryUpkeep
from tests.helpers import tables


def test_batches_equal_full_build(spark, sf0001):
    full = load_tables(spark, sf0001)
    # Three uneven batches per table, split by position in the stored file.
    cut = F.when(F.col("_metadata.row_index") % 5 == 0, 0).when(F.col("_metadata.row_index") % 5 < 3, 1).otherwise(2)
    split = {n: df.select("*", cut.alias("_b")) for n, df in full.by_name().items()}
    root = tempfile.mkdtemp()
    upkeep = SummaryUpkeep(spark, root)
    for b in range(3):
        batch = ProcurementTables(**{n: df.where(F.col("_b") == b).drop("_b") for n, df in split.items()})
        assert upkeep.apply(b, batch)
        if b == 1:
            # A restart: a new upkeep object on the same folder skips what is applied.
            upkeep = SummaryUpkeep(spark, root)
            assert not upkeep.apply(1, batch)
    got = upkeep.summary()
    expected = vendor_summary(full)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert [r.batch for r in upkeep.report().orderBy("batch").collect()] == [0, 1, 2]


def test_batches_may_lack_rows_of_any_table(spark):
    price = {"VendorNumber": 1, "Brand": 7, "Price": 9, "PurchasePrice": 5, "Volume": "750", "Description": "Red"}
    line = {"VendorNumber": 1, "VendorName": "A", "Brand": 7, "Description": "Red", "Quantity": 4, "Dollars": 20}
    sale = {"VendorNo": 1, "VendorName": "A", "Brand": 7, "SalesQuantity": 2, "SalesDollars": 18, "SalesPrice": 9, "ExciseTax": 1}
    upkeep = SummaryUpkeep(spark, tempfile.mkdtemp())
    batches = [tables(spark, purchases=[line]), tables(spark), tables(spark, prices=[price]), tables(spark, sales=[sale])]
    assert [upkeep.apply(b, batch) for b, batch in enumerate(batches)] == [True] * 4
    assert upkeep.summary().collect() == vendor_summary(tables(spark, [price], [line], [sale])).collect()
    assert [r.rows for r in upkeep.report().orderBy("batch").collect()] == [0, 0, 1, 1]
