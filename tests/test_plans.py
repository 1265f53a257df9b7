"""Plan shapes: no Python evaluation, no cartesian products, pushed filters."""

import os

import pytest

from citeloom.plans import jobs

PLAN_JOBS = [
    "closure_summary", "paper_closure", "closed_citations", "two_hop_pairs", "co_citation_counts",
    "citation_support", "citation_quality_summary", "read_tagged", "read_json", "validate_json_lines",
]


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_no_python_and_no_cartesian(spark, data_root, name):
    plan = physical_plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_id_range_scan_pushes_its_bound(spark, data_root):
    plan = physical_plan(jobs.scan_id_range(spark, os.path.join(data_root, "sf0.001"), start=1000, n=5))
    assert "GreaterThanOrEqual(paper_id,1000)" in plan
    assert "TakeOrderedAndProject" in plan


def test_closure_reads_only_the_needed_columns(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    plan = physical_plan(jobs.current(spark, folder).select("paper_id", "references"))
    assert "abstract" not in plan and "title" not in plan


def test_two_hop_merge_reads_the_stored_table_without_a_shuffle(spark, data_root):
    from citeloom.plans import jobs

    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = jobs.two_hop_merge(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    lines = plan.splitlines()
    joins = [i for i, line in enumerate(lines) if "SortMergeJoin" in line and "Inner" in line]
    # The first merge is that of the citations with the table; its second child is the table.
    start = joins[0]
    indent = lines[start].index("+-") + 3 if "+-" in lines[start] else lines[start].index(":-") + 3
    sides = [i for i in range(start + 1, len(lines)) if lines[i][indent:indent + 2] == "+-"]
    end = next((i for i in range(sides[0] + 1, len(lines)) if lines[i][indent:indent + 1] != " "), len(lines))
    table_side = lines[sides[0]:end]
    assert any("Bucketed: true" in line for line in table_side) and not any("Exchange" in line for line in table_side)
