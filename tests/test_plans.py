"""Plan checks over every read-only job: no Python UDF, no cartesian or nested-loop join, and no window
without partition keys unless its input is already cut to a top-k."""

import inspect
import json
import os

import pytest

from chainstat import jobs

# Jobs that write files when called; their plans are checked through the jobs they are built from.
WRITERS = {"land_snapshots", "load_latest_snapshots", "ingest_new_snapshots", "build_warehouse", "weekly_refresh",
           "incremental_upsert", "incremental_refresh", "player_strength", "export_member_records", "validate_raw_documents"}
FORBIDDEN = {"BatchEvalPythonExec", "ArrowEvalPythonExec", "CartesianProductExec", "BroadcastNestedLoopJoinExec"}
LIMITS = {"TakeOrderedAndProjectExec", "GlobalLimitExec", "CollectLimitExec"}


def _job_names():
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_") or name in WRITERS:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "tables_dir"]:
            names.append(name)
    return sorted(names)


def _tree(nodes):
    """Rebuild (class name, node, children) from the pre-order node list of a plan's JSON."""
    pos = 0

    def build():
        nonlocal pos
        node = nodes[pos]
        pos += 1
        return node["class"].split(".")[-1], node, [build() for _ in range(node["num-children"])]
    return build()


def _walk(t):
    yield t
    for c in t[2]:
        yield from _walk(c)


def _plans(df):
    plan = df._jdf.queryExecution().executedPlan()
    if plan.getClass().getName().endswith("AdaptiveSparkPlanExec"):
        plan = plan.inputPlan()
    yield _tree(json.loads(plan.toJSON()))


@pytest.mark.parametrize("name", [n for n in _job_names() if n not in ("latest_start", "read_table", "warehouse")])
def test_plan_has_no_udf_cross_join_or_unbounded_single_window(spark, name):
    df = getattr(jobs, name)(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    for tree in _plans(df):
        for cls, node, children in _walk(tree):
            assert cls not in FORBIDDEN, f"{name}: {cls}"
            if cls == "WindowExec" and node.get("partitionSpec") in ([], "[]"):
                below = {c for child in children for c, _, _ in _walk(child)}
                assert below & LIMITS, f"{name}: a window without partition keys over unbounded input"
