"""The change feed: the merged table equals the direct application, which equals plain SQL."""

from __future__ import annotations

from lapsewise import jobs
from lapsewise.sources import changes
from lapsewise.sources import order_lines as ol
from tests.conftest import as_bag, data_dir, duck_rows

APPLY_CHANGES_SQL = """
WITH l AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) AS rn
                   FROM (SELECT DISTINCT * FROM order_lines)) WHERE rn = 1
),
c AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY changed_at DESC, change_id DESC) AS rn
                   FROM (SELECT DISTINCT * FROM order_line_changes)) WHERE rn = 1
)
SELECT coalesce(c.line_id, l.line_id) AS line_id,
       CASE WHEN c.op IS NOT NULL THEN c.order_id ELSE l.order_id END AS order_id,
       CASE WHEN c.op IS NOT NULL THEN c.order_date ELSE l.order_date END AS order_date,
       CASE WHEN c.op IS NOT NULL THEN c.customer_id ELSE l.customer_id END AS customer_id,
       CASE WHEN c.op IS NOT NULL THEN c.sales ELSE l.sales END AS sales,
       CASE WHEN c.op IS NOT NULL THEN c.profit ELSE l.profit END AS profit,
       CASE WHEN c.op IS NOT NULL THEN c.quantity ELSE l.quantity END AS quantity,
       CASE WHEN c.op IS NOT NULL THEN c.changed_at ELSE l.loaded_at END AS loaded_at
FROM l FULL OUTER JOIN c ON l.line_id = c.line_id
WHERE c.op IS NULL OR c.op <> 'D'
"""
CHECKED = ["line_id", "order_id", "order_date", "customer_id", "sales", "profit", "quantity", "loaded_at"]


def test_apply_changes_matches_sql(spark):
    d = data_dir("odd")
    got = changes.apply_changes(ol.order_lines(spark, d), changes.order_line_changes(spark, d)).select(*CHECKED)
    cols, rows = duck_rows(d, APPLY_CHANGES_SQL, ("order_lines", "order_line_changes"))
    assert cols == CHECKED
    assert as_bag(got.collect()) == as_bag(rows)


def test_merged_table_equals_direct_application(spark):
    d = data_dir("odd")
    merged = jobs.apply_order_line_changes(spark, d)
    direct = changes.apply_changes(ol.order_lines(spark, d), changes.order_line_changes(spark, d))
    assert as_bag(merged.collect()) == as_bag(direct.select(*merged.columns).collect())


def test_merge_in_two_batches_ignores_older_events(spark, scratch):
    import os

    d = data_dir("odd")
    feed = changes.order_line_changes(spark, d)
    path = os.path.join(scratch, "current_two_batches")
    changes.write_current_lines(ol.order_lines(spark, d), path)
    newest_first = feed.orderBy(feed.changed_at.desc())
    n = feed.count()
    first, second = newest_first.limit(n // 2), newest_first.subtract(newest_first.limit(n // 2))
    changes.merge_changes(spark, path, first)
    changes.merge_changes(spark, path, second)
    got = changes.read_current_lines(spark, path)
    direct = changes.apply_changes(ol.order_lines(spark, d), feed)
    assert as_bag(got.collect()) == as_bag(direct.select(*got.columns).collect())


def _one_line_feed(spark, feed, events):
    """Made-up events for one line: (change_id, op, day, quantity)."""
    from pyspark.sql import functions as F

    shape = feed.where("op = 'U'").limit(1)
    rows = spark.createDataFrame(events, "n long, what string, day int, amount int").crossJoin(shape.drop("change_id", "op", "changed_at", "quantity", "line_id"))
    return rows.withColumn("changed_at", F.expr("timestamp'2025-01-01' + make_interval(0, 0, 0, day)")).selectExpr(
        "n as change_id", "bigint(-5) as line_id", "what as op", "changed_at", "amount as quantity",
        *[c for c in changes.CHANGE_PAYLOAD if c != "quantity"])


def test_small_batches_lose_no_line_and_deleted_lines_stay_deleted(spark, scratch):
    import os

    lines = ol.order_lines(spark, data_dir("sf0.001"))
    feed, path = changes.order_line_changes(spark, data_dir("sf0.001")), os.path.join(scratch, "small_batches")
    changes.write_current_lines(lines, path)
    n = changes.read_current_lines(spark, path).count()
    assert n == lines.select("line_id").distinct().count()
    quantity = lambda: [r[0] for r in changes.read_current_lines(spark, path).where("line_id = -5").select("quantity").collect()]
    for event, left in (((1, "I", 5, 3), [3]), ((3, "D", 9, None), []), ((2, "U", 7, 8), []), ((3, "D", 9, None), []), ((4, "I", 11, 6), [6])):
        changes.merge_changes(spark, path, _one_line_feed(spark, feed, [event]))
        assert quantity() == left
        assert changes.read_current_lines(spark, path).count() == n + len(left)


def test_later_runs_take_in_lines_loaded_since(spark, scratch):
    """Half of the lines are loaded before the first run; the rest and newer copies of some come after it."""
    import os

    from pyspark.sql import functions as F

    folder, source = os.path.join(scratch, "growing"), data_dir("sf0.001")
    lines = ol.order_lines(spark, source)
    changes.order_line_changes(spark, source).write.parquet(f"{folder}/order_line_changes.parquet")
    newer = lines.where("line_id % 10 = 0").withColumn("loaded_at", F.expr("loaded_at + interval 1 day")).withColumn("quantity", F.lit(77))
    for job in (jobs.apply_order_line_changes, jobs.stream_apply_changes):
        lines.where("line_id % 2 = 0").write.mode("overwrite").parquet(f"{folder}/order_lines.parquet")
        job(spark, folder).collect()
        lines.where("line_id % 2 = 1").unionByName(newer).write.mode("append").parquet(f"{folder}/order_lines.parquet")
        want = changes.apply_changes(ol.order_lines(spark, folder), changes.order_line_changes(spark, folder))
        assert want.where("quantity = 77").count() > 0
        for _ in range(2):
            got = job(spark, folder)
            assert as_bag(got.collect()) == as_bag(want.select(*got.columns).collect())


def test_only_lines_with_changes_or_copies_are_ranked(spark):
    rows = spark.range(50_000).withColumnRenamed("id", "line_id")
    wanted = spark.range(0, 50_000, 1000).withColumnRenamed("id", "line_id")
    among, rest = changes.split_by_ids(rows, wanted)
    assert among.join(wanted, "line_id").count() == 50 and among.count() < 100
    assert among.count() + rest.count() == 50_000
