"""Plan checks: relational jobs stay in the JVM and read only what they use."""

import re

import pytest

from povista.plans import reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_order_scan_reads_only_used_columns(spark, sf001):
    df = reports.late_by_state(spark, sf001)
    text = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    fields = {f.split(":")[0] for f in schemas[0].split(",")}
    assert fields == {"line_id", "late_delivery_risk", "order_country", "loaded_at"}
