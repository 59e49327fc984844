"""Exact duplicates against a plain dictionary, with tables small enough to spill many times."""

from __future__ import annotations

import hashlib
import string
from collections import defaultdict

from tripmarts.llm import exact_dedup

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _plain(docs: list[tuple]) -> dict[int, tuple]:
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[(text or "").translate(LOWER)].append(doc_id)
    return {
        i: (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items() for i in ids
    }


def _made_up_documents() -> list[tuple]:
    """Texts made up for the test: a third are one text, others differ in case, accents or a space."""
    texts = ["Same text"] * 300 + [f"text {i % 200}" for i in range(500)] + ["SAME TEXT", "same text ", "É", "é", "e", "", None, "\0", "x" * 300_000, "X" * 300_000]
    return [((i * 7919) % 100_003, t) for i, t in enumerate(texts)]


def test_groups_match_a_plain_dictionary(spark):
    docs = _made_up_documents()
    frame = spark.createDataFrame([(*d, {"a": 1}) for d in docs], "doc_id long, text string, number map<string, int>").repartition(7)
    want = _plain(docs)
    for sizes in ({}, {"table_bytes": 3000, "table_rows": 50}, {"table_bytes": 1}):
        rows = exact_dedup.with_equal_texts(frame, columns=["doc_id", "number"], **sizes).collect()
        assert len(rows) == len(docs) and {r["doc_id"]: tuple(r["equal"]) for r in rows} == want
    kept = exact_dedup.without_copies(frame)
    assert kept.columns == frame.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(i for i, w in want.items() if w[2])


def test_repeated_and_missing_ids_keep_one_row(spark):
    docs = spark.createDataFrame([(5, "a"), (5, "A"), (None, "a"), (None, "b"), (None, "B")], "doc_id int, text string")
    rows = exact_dedup.with_equal_texts(docs).collect()
    found = sorted((r["text"].lower(), r["equal"]["keep_id"] or 0, r["equal"]["copies"]) for r in rows if r["equal"]["kept"])
    assert found == [("a", 5, 3), ("b", 0, 2)]
    assert exact_dedup.with_equal_texts(docs.limit(0)).collect() == []
