"""Physical plans keep the properties the jobs rely on at scale."""

import contextlib
import io
import os
import re

import pytest

from docsentinel.plans import audits, reports


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def formatted_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _nodes(plan: str, kind: str) -> list[str]:
    """Detail sections of every node of one kind in a formatted plan."""
    sections = re.split(r"\n(?=\(\d+\) )", plan)
    return [s for s in sections if re.match(rf"\(\d+\) {kind}\b", s)]


def test_flagship_scores_once_and_prunes_the_scan(spark, sf):
    plan = formatted_plan(reports.fraud_rate_by_ethnicity(spark, sf))
    assert len(_nodes(plan, "ArrowEvalPython")) == 1
    scans = _nodes(plan, "Scan parquet")
    assert any("PushedFilters: [IsNotNull(id)]" in s and "feat_0" in s for s in scans)
    truth_scans = [s for s in scans if "ethnicity" in s]
    assert truth_scans and all("birthday" not in s and "feat_0" not in s for s in truth_scans)


def test_high_risk_filter_does_not_rerun_the_model(spark, sf):
    plan = formatted_plan(reports.high_risk_documents(spark, sf))
    assert len(_nodes(plan, "ArrowEvalPython")) == 1


def test_resubmission_audit_shuffles_digests_not_payloads(spark, sf):
    plan = formatted_plan(audits.document_resubmissions(spark, sf))
    exchanges = _nodes(plan, "Exchange")
    assert exchanges
    assert all("imageData" not in s for s in exchanges)


def test_scores_are_combined_before_the_truth_join(spark, sf):
    plan = formatted_plan(reports.top_segments(spark, sf))
    # The scored side reaches the join as per-id sums: a partial aggregate sits
    # between the Python stage and the first exchange.
    head = plan.split("\n\n")[0]
    assert re.search(r"HashAggregate[\s\S]*Exchange[\s\S]*HashAggregate[\s\S]*ArrowEvalPython", head)
