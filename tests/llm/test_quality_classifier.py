"""The quality classifier on labelled documents it has not learned from, and on odd rows."""

from __future__ import annotations

import os
import zlib

from pyspark.sql import functions as F

from lapsewise.llm.quality_classifier import held_out, quality_scores


def test_held_out_documents_are_told_apart(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    documents, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    rows = quality_scores(documents, labels).collect()
    assert len(rows) == documents.count() and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in rows)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in rows)
    truth = {r["doc_id"]: r["quality"] for r in labels.where("quality is not null").collect()}
    right = [r["predicted"] == truth[r["doc_id"]] for r in rows if r["held_out"] and r["doc_id"] in truth]
    assert len(right) > 50 and sum(right) >= 0.95 * len(right)
    # Labels of held-out documents, and all other columns, leave every score as it is.
    turned = labels.withColumn("quality", F.when(held_out(), 1 - F.col("quality")).otherwise(F.col("quality")))
    other = documents.withColumn("lang", F.lit("x")).withColumn("source", F.lit(None).cast("string")).repartition(5)
    assert {(r["doc_id"], r["score"]) for r in quality_scores(other, turned).collect()} == {(r["doc_id"], r["score"]) for r in rows}


def test_odd_rows(spark):
    """Invented rows: missing and repeated ids and texts, a very long text, an id labelled twice, no labels at all."""
    documents = spark.createDataFrame([(1, "good text"), (1, "good text"), (None, None), (2, ""), (3, "very long " * 50_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 0), (3, None), (None, 1), (4, 1)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        rows = quality_scores(documents, known).collect()
        assert len(rows) == 5 and all(0 <= r["score"] <= 1 for r in rows)
    assert quality_scores(documents.limit(0), labels).collect() == []
