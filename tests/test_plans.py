"""Physical-plan properties: pushdown, broadcast joins, single scans, no row-at-a-time Python."""

import contextlib
import io

from curbside.plans import  revenue


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_revenue_study_has_no_python(spark, small_dir):
    plan = _plan(revenue.revenue_study(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
