"""Benchmark passages, SimHash groups and repeated passages against brute-force versions."""

import hashlib
import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from xxhash import xxh64_intdigest

from tripmarts.llm import simhash, substring_dedup
from tripmarts.llm.components import connected_components
from tripmarts.llm.decontamination import decontaminated, is_contaminated, with_benchmark_hits, words_hit
from tripmarts.llm.simhash import near_duplicate_groups, one_of_each_group
from tripmarts.llm.substring_dedup import without_repeated_passages

TEXTS = StructType([StructField("doc_id", LongType()), StructField("text", StringType())])
WORDS = [a + b for a in "bdkmnprst" for b in ("a", "é", "io", "un")]


def text(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts with copies, near copies, shared passages and odd rows."""
    rng = random.Random(5)
    shared = [text(rng, n) for n in (49, 50, 51, 70, 130)]
    rows = [(i, text(rng, rng.choice((3, 30, 60, 200)))) for i in range(10, 50)]
    rows += [(100 + i, f"{text(rng, 20)}\n{p} {text(rng, 5)}") for i, p in enumerate(shared * 3)]
    rows += [(200 + i, rows[30 + i][1]) for i in range(8)]
    base = text(rng, 600).split()
    for i in range(12):
        words = list(base)
        words[rng.randrange(600)] = "zz"
        rows.append((300 + i, " ".join(words)))
    rows += [(1, None), (2, ""), (3, " \t\n"), (4, "One"), (5, "one"), (6, " ".join(["ab"] * 400)), (400, "a\x1cb c d")]
    rng.shuffle(rows)
    return rows


def test_benchmark_hits_match_brute_force(spark, corpus):
    rng = random.Random(6)
    texts = [t for _, t in corpus if t]
    items = [(str(i), " ".join(rng.choice(texts).upper().split()[:n])) for i, n in enumerate([1, 2, 5, 12, 13, 14, 40] * 3)]
    items += [("7", "ab, AB; ab"), (None, texts[3]), ("empty", ""), ("none", None)]

    def words(t):
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)

    passages = set()
    for name, t in items:
        w = words(t)
        n = min(13, len(w))
        passages |= {(name, tuple(w[i : i + n])) for i in range(len(w) - n + 1) if w}
    expected = set()
    for doc_id, t in corpus:
        w, hit, found = words(t), set(), set()
        for name, p in passages:
            for i in range(len(w) - len(p) + 1):
                if tuple(w[i : i + len(p)]) == p:
                    hit |= set(range(i, i + len(p)))
                    found |= {name} - {None}
        expected.add((doc_id, len(w), len(hit), ",".join(sorted(found)), bool(hit) and 20 * len(hit) >= len(w)))

    docs = spark.createDataFrame(corpus, TEXTS).withColumn("hits", F.lit("clashes"))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = with_benchmark_hits(docs, benchmark).select(
        "doc_id", "hits.n_words", words_hit(), F.array_join("hits.items", ","), is_contaminated()
    )
    assert {tuple(r) for r in got.collect()} == expected
    clean = decontaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {e[0] for e in expected if not e[-1]}


def test_benchmark_in_several_parts_gives_the_same_hits(spark, corpus, monkeypatch):
    docs = spark.createDataFrame(corpus, TEXTS)
    benchmark = docs.select(F.col("doc_id").alias("item_id"), "text").where("doc_id between 10 and 30")
    whole = with_benchmark_hits(docs, benchmark).select("doc_id", "hits").collect()
    monkeypatch.setattr("tripmarts.llm.decontamination.PART_CHARS", 5_000)
    assert sorted(with_benchmark_hits(docs, benchmark).select("doc_id", "hits").collect()) == sorted(whole)


def brute_fingerprint(t):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(nodes, linked):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in linked:
        x, y = sorted((root(a), root(b)))
        parent[y] = x
    return {n: root(n) for n in nodes}


@pytest.mark.parametrize("crowded", [simhash.CROWDED, 0])
def test_simhash_groups_match_brute_force(spark, corpus, monkeypatch, crowded):
    monkeypatch.setattr(simhash.fingerprint_links, "__defaults__", (crowded,))
    prints = {d: brute_fingerprint(t) for d, t in corpus}
    close = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 2]
    groups = brute_components(prints, close)
    docs = spark.createDataFrame(corpus, TEXTS)
    got = near_duplicate_groups(docs).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == groups
    assert len(set(groups.values())) < len(groups) - 15
    kept = one_of_each_group(docs.union(docs).withColumn("print", F.lit(1)))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))


def test_links_between_close_fingerprints_are_all_found(spark):
    rng = random.Random(1)
    values = {0}
    while len(values) < 400:  # a random walk in steps of one to four bits
        x = rng.choice(sorted(values))
        for _ in range(rng.randint(1, 4)):
            x ^= 1 << rng.randrange(64)
        values.add(x)
    signed = {v: v - (v >> 63 << 64) for v in values}
    numbers = {v: i for i, v in enumerate(sorted(values))}
    expected = {tuple(sorted((numbers[a], numbers[b]))) for a, b in combinations(values, 2) if (a ^ b).bit_count() <= 2}
    prints = spark.createDataFrame([(signed[v], numbers[v]) for v in values], "print bigint, node bigint")
    links = simhash.fingerprint_links(prints).collect()
    assert {tuple(sorted((r.a, r.b))) for r in links} == expected


def test_components_of_chains_stars_and_rings(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(200, 260)] + [(300, 301), (301, 302), (302, 300)]
    links += [(rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(200)]
    nodes = {n for pair in links for n in pair}
    expected = brute_components(nodes, links)
    rows = links + [(1, None), (7, 7)]
    got = connected_components(spark.createDataFrame(rows, "a bigint, b bigint")).collect()
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert {r.node: r.component for r in got} == {n: expected[n] for n in linked} and len(got) == len(linked)


@pytest.mark.parametrize("sent_cells", [substring_dedup.SENT_CELLS, 0])
def test_repeated_passages_match_brute_force(spark, corpus, monkeypatch, sent_cells):
    monkeypatch.setattr(substring_dedup, "SENT_CELLS", sent_cells)

    def words(t):
        return re.findall(r"[^\x20\x09-\x0D]+", t or "")

    first = {}
    for doc_id, t in sorted(corpus):
        w = words(t)
        for i in range(len(w) - 49):
            first.setdefault(tuple(w[i : i + 50]), doc_id)
    expected = set()
    for doc_id, t in corpus:
        w, gone = words(t), set()
        for i in range(len(w) - 49):
            if first[tuple(w[i : i + 50])] < doc_id:
                gone |= set(range(i, i + 50))
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        expected.add((doc_id, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    assert sum(e[2] > 0 for e in expected) == 20
    docs = spark.createDataFrame(corpus + [(None, corpus[0][1])], TEXTS).withColumn("row", F.lit("clashes"))
    got = without_repeated_passages(docs).where("doc_id is not null")
    assert {(r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in got.collect()} == expected


def test_each_text_gets_its_own_repeated_cells(spark, corpus):
    cells = 1 << 16
    texts = spark.createDataFrame(corpus, TEXTS).withColumn("text", F.col("text").cast("binary"))
    repeated = substring_dedup.repeated_cells(texts, 50, cells)
    for row in substring_dedup.with_own_repeated_cells(texts, 50, cells).collect():
        touched = [c for cells_of_row in substring_dedup._touched(row["text"], 50, cells) for c in cells_of_row.tolist()]
        assert sorted(row["cells"] or []) == sorted(c for c in touched if repeated[c >> 3] >> (c & 7) & 1)


def test_empty_tables(spark):
    none = spark.createDataFrame([], TEXTS)
    benchmark = spark.createDataFrame([], "item_id string, text string")
    assert with_benchmark_hits(none, benchmark).count() == 0
    assert near_duplicate_groups(none).count() == one_of_each_group(none).count() == 0
    assert without_repeated_passages(none).count() == 0
    assert decontaminated(spark.createDataFrame([(1, "a b")], TEXTS), benchmark).count() == 1


def test_unrelated_texts_with_one_id_all_stay(spark):
    rng = random.Random(8)
    one, two = text(rng, 80), text(rng, 80)
    rows = [(5, one), (5, two), (3, one), (5, two), (7, two), (None, one)]
    kept = one_of_each_group(spark.createDataFrame(rows, TEXTS)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(3, one), (5, two), (None, one)], key=str)
