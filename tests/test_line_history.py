"""Versions, snapshots and restatements of order lines against a plain calculation line by line."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pytest

from lapsewise import jobs
from lapsewise.sources import changes, storage
from lapsewise.sources import order_lines as ol
from lapsewise.sources.line_versions import lines_at
from tests.conftest import as_bag, data_dir, duck_rows

SHOWN = ("order_id", "order_date", "customer_id", "quantity", "sales")
FIRST, SECOND = (dt.datetime(year, month, 1, tzinfo=dt.timezone.utc) for year, month in ((2024, 7), (2025, 1)))


def _versions(folder):
    """(line_id, valid_from, valid_to, shown columns) of every version."""
    def rows(table, *names):
        return {row for row in duck_rows(data_dir(folder), f"SELECT {', '.join((*names, *SHOWN))} FROM {table}", (table,))[1]}

    events = defaultdict(dict)
    for line, at, change, op, *shown in sorted(rows("order_line_changes", "line_id", "changed_at", "change_id", "op"), key=lambda r: (r[1], r[2])):
        events[line][at] = (op, shown)
    for line, at, *shown in rows("order_lines", "line_id", "loaded_at"):
        if not any(changed <= at for changed in events[line]):
            events[line][at] = ("L", shown)
    found = []
    for line, own in events.items():
        times = sorted(own)
        found += [(line, at, after, *own[at][1]) for at, after in zip(times, times[1:] + [None]) if own[at][0] != "D"]
    return found


@pytest.fixture(scope="module")
def history(spark):
    return storage.checkpointed(jobs.order_line_history(spark, data_dir("sf0.01")))


def test_versions(spark, history):
    assert as_bag(history.select("line_id", "valid_from", "valid_to", *SHOWN).collect()) == as_bag(_versions("sf0.01"))
    current = changes.apply_changes(ol.order_lines(spark, data_dir("sf0.01")), changes.order_line_changes(spark, data_dir("sf0.01")))
    open_lines = history.where("valid_to is null").withColumnRenamed("valid_from", "loaded_at")
    assert as_bag(open_lines.select(*current.columns).collect()) == as_bag(current.collect())


def test_past_state_and_sales_bridge(spark, history):
    versions = _versions("sf0.01")
    reports = []
    for at in (FIRST, SECOND):
        held = [v for v in versions if v[1] <= at and (v[2] is None or v[2] > at)]
        assert as_bag(lines_at(history, at).select("line_id", *SHOWN).collect()) == as_bag([(v[0], *v[3:]) for v in held])
        reports.append({(v[4].replace(day=1), v[0]): v[7] or Decimal(0) for v in held if None not in v[3:6]})
    expected = defaultdict(lambda: [Decimal(0)] * 5)
    for month, line in reports[0].keys() | reports[1].keys():
        if month < FIRST.date():
            a, b = (report.get((month, line)) for report in reports)
            moved = [a or 0, b if a is None else 0, a if b is None else 0, b - a if None not in (a, b) else 0, b or 0]
            expected[month] = [x + y for x, y in zip(expected[month], moved)]
    assert as_bag(jobs.restated_sales_bridge(spark, data_dir("sf0.01")).collect()) == as_bag([(m, *v) for m, v in expected.items()])
    same = jobs.restated_sales_bridge(spark, data_dir("sf0.01"), FIRST, FIRST)
    assert same.where("added_sales != 0 or removed_sales != 0 or corrected_sales != 0 or first_sales != second_sales").count() == 0


def test_snapshots_build_upon_one_another(spark, scratch):
    folder = data_dir("odd")
    lines, feed = ol.order_lines(spark, folder), changes.order_line_changes(spark, folder)
    path = os.path.join(scratch, "snapshots")
    whole = changes.write_snapshot(lines, feed, SECOND, os.path.join(scratch, "whole"))
    assert whole.where("deleted and (order_id is not null or loaded_at is not null)").count() == 0 < whole.where("deleted").count()
    changes.write_snapshot(lines, feed, FIRST, path)
    # Rows before the first snapshot, but for changes that may come late, aren't needed for the second.
    since = lines.where(lines.loaded_at >= FIRST)
    for _ in range(2):
        assert as_bag(changes.write_snapshot(since, feed, SECOND, path).collect()) == as_bag(whole.collect())
    rest = changes.loaded_states(lines.where(lines.loaded_at >= SECOND)).unionByName(changes.changed_states(feed.where(feed.changed_at >= SECOND)))
    current = changes.live_lines(changes.merged_snapshot(whole, rest))
    assert as_bag(current.collect()) == as_bag(changes.apply_changes(lines, feed).select(*current.columns).collect())


def test_compaction_keeps_every_line(spark, scratch):
    folder, path = data_dir("sf0.001"), os.path.join(scratch, "compacted")
    feed = changes.order_line_changes(spark, folder)
    changes.write_current_lines(ol.order_lines(spark, folder), path)
    for part in range(4):
        changes.merge_changes(spark, path, feed.where(feed.change_id % 4 == part), most_batches=2)
    # Two batches make a snapshot with the loaded lines, two more stay beside it.
    assert len(storage.numbered(spark, f"{path}/snapshots")) == 1 and len(storage.stored_parts(spark, path)[1]) == 2
    want = changes.apply_changes(ol.order_lines(spark, folder), feed)
    assert as_bag(changes.read_current_lines(spark, path).select(*want.columns).collect()) == as_bag(want.collect())


def test_release_without_its_marker_is_not_read(spark, scratch):
    path = os.path.join(scratch, "releases")
    storage.release(spark, path, 1, {"numbers": spark.range(3)})
    spark.range(9).write.parquet(f"{path}/2/numbers")
    assert storage.latest_release(spark, path) == 1
    storage.release(spark, path, 2, {"numbers": spark.range(5)})
    assert storage.latest_release(spark, path) == 2 and spark.read.parquet(f"{path}/2/numbers").count() == 5
