"""Physical plan shape of the main jobs: pruned and filtered scans, one
keyed exchange with map-side reduction, no Python evaluation, no cross
products."""

import contextlib
import io

from feedworks.jobs import config as cfg
from feedworks.jobs import reports
from feedworks.jobs.common import Data
from feedworks.operators.conform import conform
from feedworks.plans.run import Run
from feedworks.plans.standardize import standardize_entity
from feedworks.sources.tables import feed_of_source
from tests.conftest import data_dir


def plan_of(df) -> str:
    """The physical plan as ``explain`` prints it."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def sales(spark):
    d = Data(spark, data_dir("sf0.001"))
    spec = d.spec(cfg.SALES_SPEC)
    bronze = feed_of_source(d.vendor_feed, cfg.FILE_SOURCE)
    return standardize_entity(bronze, spec, cfg.FILE_SOURCE, Run.start(), "UTC")


def test_entity_plan_has_one_exchange_and_a_pruned_scan(spark):
    plan = plan_of(sales(spark))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_min" in plan
    assert "StringStartsWith(feed_file,/inbox/fernhill_files/)" in plan
    assert "ReadSchema: struct<feed_file:string,prod_id:string,sub_category:string,sales_amt:string," \
           "transaction_date:string>" in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_conform_is_one_projection(spark):
    d = Data(spark, data_dir("sf0.001"))
    out = conform(d.vendor_feed, d.spec(cfg.CUSTOMERS_SPEC))
    out.collect()
    plan = plan_of(out).split("== Initial Plan ==")[0]
    assert "hashpartitioning" not in plan
    assert plan.count("Project [") == 1
    assert "*(" in plan.split("Project [")[0][-8:] or "WholeStageCodegen" in plan


def test_late_rows_join_is_an_equi_join(spark):
    plan = plan_of(reports.late_arrival_report(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan


def test_profile_expands_rows_only_to_unpivot(spark):
    plan = plan_of(reports.feed_column_profile(spark, data_dir("sf0.001")))
    assert plan.count("Expand [") == 1
    assert "partial_count" in plan
