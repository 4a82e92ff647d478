"""Texts of the mix against the documents they come from."""

from __future__ import annotations

from pyspark.sql import functions as F

from lapsewise.llm.source_mix import mix_report, mixed_documents, source_targets


def test_texts_of_a_partly_drawn_pass_have_no_gaps(spark):
    """Invented documents whose words are numbered, so words from both sides of a gap would show."""
    texts = {i: " ".join(f"{i}.{k}" for k in range(n)) for i, n in enumerate((400, 3, 90, 250, 1, 33))}
    frame = spark.createDataFrame([(i, t, "ab"[i % 2]) for i, t in texts.items()], "doc_id long, text string, source string")
    options = {"share": 0.6, "block_words": 8}
    rows = mixed_documents(frame, **options).collect()
    for row in rows:
        assert f" {row['text'].strip()} " in f" {texts[row['doc_id']]} "
    assert len(rows) > len({r["doc_id"] for r in rows})
    taken = {r["doc_id"]: r["taken"] for r in mix_report(frame, **options).collect()}
    assert {i: sum(len(r["text"].split()) for r in rows if r["doc_id"] == i) for i in texts} == taken
    # Runs are whole: no two rows of a document continue each other within the one pass drawn.
    ends = {r["text"].split()[-1] for r in rows}
    before = {f"{i}.{int(k) - 1}" for i, k in (r["text"].split()[0].split(".") for r in rows)}
    assert not ends & before


def test_documents_taken_whole_keep_their_text(spark):
    frame = spark.createDataFrame([(1, " a  b\n", "x"), (2, "c", "x"), (3, None, "x")], "doc_id long, text string, source string")
    rows = mixed_documents(frame, share=2).groupBy("doc_id", "text").agg(F.count("*").alias("n")).orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(1, " a  b\n", 2), (2, "c", 2)]


def test_report_against_plain_sums(spark):
    """Invented rows: a source of most words, missing and repeated ids, texts without words, and columns named like those of the report."""
    sizes = [(i, 1 + i * 7 % 90, "big" if i % 3 else f"s{i % 4}") for i in range(300)]
    rows = [(i, "w " * n, s, 0, "own") for i, n, s in sizes] + [(None, "a b c", None, 0, ""), (7, "w " * 50, "big", 0, ""), (7, "w " * 50, "big", 0, ""), (8, None, "none", 0, ""), (9, " \n", "none", 0, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, size int, target string")
    found = mix_report(frame, block_words=4).collect()
    words = {}
    for _, text, source, *_ in rows:
        words[source] = words.get(source, 0) + len((text or "").split())
    targets = source_targets(words)
    assert len(found) == len(rows) and sorted(r["size"] for r in found) == sorted(len((r[1] or "").split()) for r in rows)
    for source, total in words.items():
        own = [r for r in found if r["source_size"] == total and abs(r["target"] - targets[source]) < 1e-6]
        assert own and abs(sum(r["taken"] for r in own) - targets[source]) <= 4
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in found)
    again = mix_report(frame.repartition(5), block_words=4).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))
    assert mix_report(frame.limit(0)).collect() == []
