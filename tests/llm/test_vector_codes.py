"""Vector codes against a plain version in Python's unbounded integers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from tripmarts.llm import vector_codes


def _plain(vectors: dict[int, list[float]], parts: int, entries: int, rounds: int):
    whole = {i: [math.floor(256 * x) for x in v] for i, v in sorted(vectors.items())}
    width = len(next(iter(whole.values()))) // parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    codes, errors, numbers = {i: "" for i in whole}, dict.fromkeys(whole, 0), []
    for p in range(parts):
        book = [cut(v, p) for v in list(whole.values())[:entries]]
        choose = lambda v: min(range(len(book)), key=lambda e: (distance(cut(v, p), book[e]), e))
        for _ in range(rounds):
            found = {i: choose(v) for i, v in whole.items()}
            groups = [[cut(whole[i], p) for i in whole if found[i] == e] for e in range(len(book))]
            book = [[sum(c) // len(g) for c in zip(*g)] if g else old for g, old in zip(groups, book)]
        for i, v in whole.items():
            codes[i] += f"{choose(v):02x}"
            errors[i] += distance(cut(v, p), book[choose(v)])
        numbers += [x for entry in book for x in entry]
    return codes, errors, hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()


def _compare(spark, vectors, odd=(), parts=4, entries=6, rounds=2):
    rows = [(i, v, "mine") for i, v in vectors.items()] + [(1000 + i, v, "odd") for i, v in enumerate(odd)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, code string")
    coded, books = vector_codes.with_codes(frame, parts=parts, entries=entries, rounds=rounds)
    codes, errors, digest = _plain(vectors, parts, entries, rounds)
    assert {r["doc"]["vec_id"]: (r["code"], r["error"]) for r in coded.collect()} == {i: (codes[i], errors[i]) for i in codes}
    assert coded.where("doc.code <> 'mine'").count() == 0
    assert vector_codes.codebook_digest(books) == digest


def test_codes_match_plain_integers(spark):
    rng = random.Random(3)
    # Coarse components make many ties; copies and equal codebook entries make more.
    vectors = {i: [rng.randint(-3, 3) / 256 for _ in range(8)] for i in range(120)} | {200: [0.0] * 8, 201: [0.0] * 8}
    odd = [None, [], [1.0] * 7, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] + [0.0] * 7]
    _compare(spark, vectors, odd)
    _compare(spark, {i: vectors[i] for i in range(3)})
    # Large components need several limbs.
    _compare(spark, {i: [float(rng.randint(-900_000, 900_000)) for _ in range(8)] for i in range(40)}, parts=2)


def test_products_are_exact_beyond_53_bits():
    rng = np.random.default_rng(2)
    for size, bits in ((1, 30), (3, 30), (64, 28), (500, 26), (8, 3)):
        a, b = (rng.integers(-(1 << bits), 1 << bits, (n, size)) for n in (20, 7))
        assert (vector_codes.exact_products(a, b) == a @ b.T).all()


def test_empty_and_unusable_tables(spark):
    schema = "vec_id long, embedding array<float>, label int"
    for rows in ([], [(1, None, 1)], [(1, [float("nan")], None)]):
        coded, books = vector_codes.with_codes(spark.createDataFrame(rows, schema))
        assert coded.collect() == [] and books.size == 0


def test_label_errors_join_missing_labels(spark, tmp_path):
    rows = [(i, [i / 7.0, 1.0 / (i + 1)] * 16, None if i % 3 else i % 2) for i in range(90)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = vector_codes.compressed_vectors(spark, str(tmp_path)).collect()
    label = {r[0]: r[2] for r in rows}
    sums = {}
    for r in found:
        sums[label[r["vec_id"]]] = sums.get(label[r["vec_id"]], 0) + r["error"]
    assert len(found) == 90 and all(r["label_error"] == sums[label[r["vec_id"]]] for r in found)
