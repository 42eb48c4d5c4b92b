import os
import shutil

from caskflow import jobs
from caskflow.sources import sinks


def test_a_second_run_replaces_the_summary_for_readers(spark, sf0001, tmp_path):
    folder = str(tmp_path / "tables")
    os.mkdir(folder)
    for table in os.listdir(sf0001):
        shutil.copyfile(f"{sf0001}/{table}", f"{folder}/{table}")
    first = jobs.vendor_summary(spark, folder).count()
    location = jobs.summary_location(spark, folder)
    assert sinks.read_summary(spark, location).count() == first > 0
    spark.read.parquet(f"{sf0001}/purchases.parquet").where("VendorNumber = 5523").write.parquet(f"{folder}/fewer")
    shutil.move(f"{folder}/purchases.parquet", f"{folder}/earlier")
    shutil.move(f"{folder}/fewer", f"{folder}/purchases.parquet")
    second = jobs.vendor_summary(spark, folder).count()
    assert sinks.read_summary(spark, location).count() == second < first
