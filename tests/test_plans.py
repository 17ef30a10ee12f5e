"""Plan shapes: per-row jobs stay narrow, scans prune columns, no Python runs per row."""

from __future__ import annotations

import re

from tripdrift.plans import feeds, trips
from tripdrift.sources import feed


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_row_features_need_no_shuffle(spark, sf0001):
    for job in (trips.trip_features, trips.derive_column, trips.rate_code_name, trips.epoch_seconds):
        assert "Exchange" not in _plan(job(spark, sf0001))


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(trips.pickup_zone_summary(spark, sf0001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("tip_amount" not in s and "loaded_at" not in s for s in schemas)


def test_a_load_reads_only_the_range_of_its_batches(spark, sf001):
    lines = feeds.delivered_lines(spark, sf001)
    batches = lines.where("batch_id in (2, 3)").select("batch_id").distinct()
    mine = feed.lines_of(lines, batches)
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", _plan(mine)).group(1)
    assert "GreaterThanOrEqual(batch_id,2)" in pushed and "LessThanOrEqual(batch_id,3)" in pushed
    assert mine.count() == lines.where("batch_id in (2, 3)").count() > 0
    assert feed.lines_of(lines, batches.limit(0)).count() == 0


def test_huge_batches_are_joined_in_parts(spark, sf001, monkeypatch):
    jobs = (feeds.temp_view, feeds.cast_loss_report, feeds.late_row_report)
    whole = [sorted(map(tuple, job(spark, sf001).collect())) for job in jobs]
    monkeypatch.setattr(feed, "PART_LINES", 100)
    assert [sorted(map(tuple, job(spark, sf001).collect())) for job in jobs] == whole
    lines = feeds.delivered_lines(spark, sf001)
    rows = feed.records_with(lines, feed.headers(lines))
    assert rows.count() == feed.records(lines).join(feed.headers(lines), "batch_id").count()
