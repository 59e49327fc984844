"""The corpus pipeline, mixing, sharding and revisits against plain Python on small made-up rows."""

import bisect
import datetime as dt
import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

import corpus_pipeline
from tripmarts.llm.revisits import canonical_url, resolve_not_modified
from tripmarts.llm.sharding import assign_shards, ring_nodes
from tripmarts.llm.source_mixing import mix_sources

WORDS = [a + b + c for a in ("b", "tr", "m", "sl", "p") for b in ("a", "e", "o", "ai") for c in ("n", "st", "ll", "r", "d")]


def hashed(seed: int, doc_id: int) -> int:
    """What Spark's ``xxhash64`` gives for an int and a long, unsigned."""
    first = xxh64_intdigest(seed.to_bytes(4, "little"), 42)
    return xxh64_intdigest(doc_id.to_bytes(8, "little", signed=True), first)


def copies(rows: list[tuple[int, str, str]]) -> Counter:
    """Copies of each document (id, source, text) when sources are weighted by the root of their bytes."""
    size = Counter()
    for _, source, text in rows:
        size[source] += len(text.encode())
    weights = sum(math.sqrt(n) for n in size.values())
    out = Counter()
    for doc_id, source, _ in rows:
        rate = math.sqrt(size[source]) / weights * sum(size.values()) / size[source]
        drawn, count, term = (hashed(20, doc_id) >> 11) / 2**53, 0, math.exp(-rate)
        reached = term
        while reached <= drawn:
            count += 1
            term *= rate / count
            reached += term
        out[doc_id] = count
    return +out


def test_each_document_gets_its_poisson_count(spark):
    rows = [(i, "web" if i % 7 else "books", "é" * (i % 50 + 1)) for i in range(-500, 1_500)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id bigint, source string, text string")).collect()
    assert Counter(r["doc_id"] for r in mixed) == copies(rows)
    assert all(r["copy"] >= 1 for r in mixed) and len({(r["doc_id"], r["copy"]) for r in mixed}) == len(mixed)


def test_documents_walk_clockwise_to_the_next_shard_with_room(spark):
    shards, ids = 9, range(1_000)
    nodes = ring_nodes(shards, 128)
    places = [place for place, _ in nodes]
    waiting = defaultdict(list)
    for point, doc_id in sorted((hashed(7, i) >> 32, i) for i in ids):
        waiting[bisect.bisect_left(places, point) % len(nodes)].append(doc_id)
    room = [len(ids) // shards + (s < len(ids) % shards) for s in range(shards)]
    expected, hop = {}, 0
    while any(waiting.values()):
        for arc in sorted(waiting):
            shard, left = nodes[(arc + hop) % len(nodes)][1], []
            for doc_id in waiting[arc]:
                if room[shard]:
                    room[shard] -= 1
                    expected[doc_id] = shard
                else:
                    left.append(doc_id)
            waiting[arc] = left
        hop += 1
    got = assign_shards(spark.createDataFrame([(i,) for i in ids], "doc_id bigint"), shards).collect()
    assert {r["doc_id"]: r["shard"] for r in got} == expected


def test_revisits_match_a_plain_search(spark):
    rng = random.Random(3)
    hours = rng.sample(range(24 * 40), 300)
    rows = []
    for i, hour in enumerate(hours):
        url, tag = f"http://made.up/{rng.choice('abc')}", f'"{rng.randrange(2)}"'
        rows.append((i, url, dt.datetime(2024, 1, 1) + dt.timedelta(hours=hour), rng.choice((200, 304, 304)), {"etag": tag}))
    expected = {}
    for i, url, at, status, headers in rows:
        if status == 304:
            earlier = [r for r in rows if r[1] == url and r[3] == 200 and r[2] < at]
            latest = max(earlier, key=lambda r: r[2], default=None)
            same = latest and latest[4] == headers
            expected[i] = (latest[0], "resolved") if same else (None, "changed" if latest else "no response")
    captures = spark.createDataFrame(rows, "record_id bigint, url string, captured_at timestamp, status int, headers map<string, string>")
    got = {r["record_id"]: (r["response_id"], r["outcome"]) for r in resolve_not_modified(captures).collect()}
    assert {i: got[i] for i in expected} == expected and len({o for _, o in expected.values()}) == 3


def test_parameters_that_select_content_tell_pages_apart(spark):
    urls = spark.createDataFrame([("http://made.up/file?ref=main",), ("http://made.up/file?ref=old&utm_source=x",)], "url string")
    assert [r[0] for r in urls.select(canonical_url()).collect()] == ["made.up/file?ref=main", "made.up/file?ref=old"]


def fingerprint(text: str) -> int:
    words = text.lower().split()
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.fixture
def corpus(spark, tmp_path):
    """Made-up documents: readable ones, symbol junk, copies, and some with a benchmark item inside."""
    rng = random.Random(11)

    def prose(n):
        return " ".join(rng.choice(WORDS) for _ in range(n))

    items = [prose(20) for _ in range(3)]
    good = {i: prose(rng.randrange(40, 120)) for i in range(200)}
    good |= {200 + i: good[i * 3] for i in range(20)}
    good |= {220 + i: f"{good[i * 5]} {rng.choice(WORDS)}" for i in range(20)}
    good |= {240 + i: f"{prose(30)} {items[i % 3]} {prose(20)}" for i in range(15)}
    junk = {300 + i: " ".join(rng.choice(("$$$", "|||", "##9", "<<>>", "%%%%")) for _ in range(60)) for i in range(60)}
    source = {i: rng.choice(("web", "web", "web", "books")) for i in good | junk}
    rows = [(i, source[i], text) for i, text in (good | junk).items()]
    spark.createDataFrame(rows, "doc_id bigint, source string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i in good)) for i in good | junk]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path), good, source, items


def test_pipeline_matches_its_stages_in_plain_python(spark, corpus):
    root, good, source, items = corpus
    prints = {i: fingerprint(text) for i, text in good.items()}
    group = {i: i for i in good}
    for a, b in combinations(sorted(good), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    first = [i for i in good if group[i] == i]
    clean = [i for i in first if not any(item in good[i] for item in items)]
    assert len(good) > len(first) > len(clean) > 100
    expected = copies([(i, source[i], good[i]) for i in clean])

    got = corpus_pipeline.run(spark, root).collect()
    assert Counter(r["doc_id"] for r in got) == expected
    assert all((r["source"], r["text"]) == (source[r["doc_id"]], good[r["doc_id"]]) for r in got)
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
    assert len(slots) == 40 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
