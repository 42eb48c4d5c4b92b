"""Physical plans stay distributed: no cartesian products or nested-loop joins, no
Python evaluation at all, and every gather into one partition is fed by an aggregate
or a limit, so it carries few rows. Filters and column choices reach the Parquet
scans."""

import re

import pytest

from caskflow import jobs
from caskflow.plans.spotcheck import vendor_purchases_by_brand
from caskflow.plans.summary import vendor_summary
from caskflow.sources.tables import load_tables, read_table

JOBS = sorted(
    n for n in dir(jobs)
    if not n.startswith("_") and callable(getattr(jobs, n))
    and getattr(getattr(jobs, n), "__module__", "") == "caskflow.jobs"
)
PASS_THROUGH = ("AQEShuffleRead", "ShuffleQueryStage", "Sort ", "Project ", "Filter ", "InputAdapter",
                "WholeStageCodegen", "ColumnarToRow", "Exchange SinglePartition")
SMALL_INPUTS = ("HashAggregate", "ObjectHashAggregate", "SortAggregate", "TakeOrderedAndProject",
                "GlobalLimit", "LocalLimit", "CollectLimit")


def _node(line: str) -> str:
    text = line.split("+- ", 1)[-1].strip()
    return re.sub(r"^\*\(\d+\) ", "", text)


def _gathers_few_rows(lines: list[str]) -> list[str]:
    """Nodes feeding a single-partition exchange that are neither aggregates nor limits."""
    bad = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" not in line:
            continue
        for child in lines[i + 1:]:
            node = _node(child)
            if node.startswith(PASS_THROUGH):
                continue
            if not node.startswith(SMALL_INPUTS):
                bad.append(node[:80])
            break
    return bad


@pytest.mark.parametrize("name", JOBS)
def test_plan_stays_distributed(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert _gathers_few_rows(plan.splitlines()) == []


def test_vendor_filter_reaches_the_scan(spark, sf0001):
    df = vendor_purchases_by_brand(read_table(spark, sf0001, "purchases"), 5523)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(VendorNumber,5523)" in plan


def test_summary_scans_read_only_needed_columns(spark, sf0001):
    df = vendor_summary(load_tables(spark, sf0001))
    plan = df._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas, plan
    for schema in schemas:
        for unused in ("InventoryId", "Store", "PODate", "ReceivingDate", "Classification", "Approval"):
            assert f"{unused}:" not in schema
