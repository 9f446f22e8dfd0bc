"""The nightly run publishes its reports only when every step succeeded."""

import os
import tempfile

import pytest

from innsight.plans import refresh


def test_failed_report_leaves_the_run_unpublished(spark, data_root, monkeypatch):
    out = tempfile.mkdtemp(prefix="innsight-nightly-")
    source = os.path.join(data_root, "sf0.001")
    builders = refresh.report_builders

    def failing(op, wh):
        steps = dict(builders(op, wh))

        def broken():
            raise RuntimeError("report step failed")

        steps["payment_trends"] = broken
        return steps

    monkeypatch.setattr(refresh, "report_builders", failing)
    with pytest.raises(RuntimeError):
        refresh.nightly_refresh(spark, source, out, "2027-01-01", run_id="bad")
    assert refresh.latest_published(spark, out) is None

    monkeypatch.setattr(refresh, "report_builders", builders)
    counts = {r.report_name: r.row_count for r in refresh.nightly_refresh(spark, source, out, "2027-01-01", "good").collect()}
    assert set(counts) == set(refresh.REPORTS) and counts["top_guests"] == 10
    assert refresh.latest_published(spark, out).endswith("run-2027-01-01-good")
