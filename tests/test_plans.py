"""Plan shapes that keep expensive steps from running twice."""

import contextlib
import io
import os

from conftest import data_root
from vecrec.plans import index, reports


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_annotated_results_read_the_search_once_from_a_checkpoint(spark):
    base = os.path.join(data_root(), "sf0.001")
    plan = plan_text(reports.annotate_results(spark, base))
    assert "FlatMapCoGroupsInArrow" not in plan


def test_ivf_overlap_scores_every_cell_in_one_kernel_pass(spark):
    base = os.path.join(data_root(), "sf0.001")
    plan = plan_text(index.ivf_exact_overlap(spark, base))
    assert plan.count("FlatMapCoGroupsInArrow") == 1
