"""Importance resampling against a plain version that adds up gains feature by feature."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np

from tripmarts.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _features(text: str | None) -> list[int]:
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]
    return [crc32(x.encode()) % 10_000 for x in words + pairs]


def _plain(docs: list[tuple], target: list[str | None]) -> dict[int, tuple]:
    s, t = Counter(), Counter()
    for _, text in docs:
        s.update(_features(text))
    for text in target:
        t.update(_features(text))
    n_s, n_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (n_s + 10_000) / ((s[b] + 1) * (n_t + 10_000))))
    out, order = {}, []
    for doc_id, text in docs:
        found = _features(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[doc_id] = [len(found), weight, score, None]
        if (len(found) + 1) // 2 >= 20:
            order.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(order)[: 25 * len(order) // 100], 1):
        out[doc_id][3] = rank
    return {k: tuple(v) for k, v in out.items()}


def _made_up_documents() -> list[tuple]:
    """Texts made up for the test: few different words, odd characters, copies, and one very long text."""
    words = ["alpha", "Beta", "gamma,delta", "ÉCLAIR", "x1", "the", "THE", "naïve", "&", "z"]
    docs = [(i, " ".join(words[(i * k + k) % len(words)] for k in range(i % 60))) for i in range(150)]
    return [*docs, (150, None), (151, ""), (152, " \n\t"), (153, "the " * 70_000), (154, docs[59][1]), (155, "?")]


def test_weights_scores_and_ranks_match_a_plain_count(spark):
    docs, target = _made_up_documents(), ["alpha beta the the", None, "x1 éclair naïve", ""]
    frame = spark.createDataFrame([(*d, "mine") for d in docs], "doc_id long, text string, rank string")
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    scored = importance.with_importance(frame, goal).drop("text")
    rows = importance.with_draw(scored).select("doc_id", "importance.n_features", "importance.weight", "importance.score", "rank")
    assert {r[0]: tuple(r[1:]) for r in rows.collect()} == _plain(docs, target)
    kept = importance.resampled(frame, goal)
    assert kept.columns == frame.columns and {r["rank"] for r in kept.collect()} == {"mine"}
    assert kept.count() == sum(v[3] is not None for v in _plain(docs, target).values())


def test_repeated_and_missing_ids_and_empty_tables(spark):
    text = "word " * 30
    docs = spark.createDataFrame([(1, text)] * 8 + [(None, text)] * 4, "doc_id long, text string")
    goal = spark.createDataFrame([], "text string")
    ranks = sorted(r["rank"] for r in importance.with_draw(importance.with_importance(docs, goal)).collect() if r["rank"])
    assert ranks == [1, 2, 3]
    assert importance.with_draw(importance.with_importance(docs.limit(0), goal)).collect() == []


def test_bit_planes_add_up_exactly():
    rng = np.random.default_rng(5)
    for gains in (rng.integers(-9000, 9000, 100), np.array([-8, 7, 0]), np.zeros(5, dtype=np.int64), np.array([-1])):
        features = [rng.integers(0, len(gains), n) for n in (0, 1, 700, 5000)]
        found = importance.summed_gains(features, importance.gain_planes(gains.astype(np.int64)))
        assert found.tolist() == [int(gains[f].sum()) for f in features]
