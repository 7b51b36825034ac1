"""Physical plans stay in the JVM: no Python UDF or pandas stage."""

import contextlib
import io

import pytest

from certloom import catalog

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "FlatMapCoGroupsInPandas",
                "MapInPandas", "PythonMapInArrow", "AggregateInPandas", "WindowInPandas")


@pytest.mark.parametrize("name", sorted(catalog.JOB_PATHS))
def test_no_python_in_plan(spark, data_dir, name):
    df = catalog.job(name)(spark, f"{data_dir}/sf0.001")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    plan = out.getvalue()
    assert not [n for n in PYTHON_NODES if n in plan], plan


def test_trail_gaps_deal_rows_by_their_number(spark, data_dir, capsys):
    catalog.job("workflow_trail_gaps")(spark, f"{data_dir}/sf0.001").explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out
