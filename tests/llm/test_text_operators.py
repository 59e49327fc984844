"""Page text, revisits, quality rules and model, mixing, sharding and token lengths on small made-up rows."""

import base64
import datetime as dt
import re
import time
from collections import Counter

import pyarrow.parquet as pq
import pytest
import regex
from pyspark.sql import functions as F

from tripmarts.llm import main_text, quality_model, token_lengths
from tripmarts.llm.main_text import extract_text, with_main_text
from tripmarts.llm.quality_rules import best_order, cascade_order, with_base_counts, with_quality_verdict
from tripmarts.llm.revisits import canonical_url, resolve_not_modified
from tripmarts.llm.sharding import assign_shards, ring_nodes, settle_overflow
from tripmarts.llm.simhash import one_of_each_group
from tripmarts.llm.source_mixing import mix_sources, repetition_rates

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
<header><a>Home</a></header><nav><ul><li>Menu</li></ul></nav><div class="cookie-notice">We use cookies</div>
<article><h1>Fish &amp; chips</h1><p><b>One  two<br><p>Three&nbsp;<i>f</i>our<div class="ad">Buy</div>
<form><input>Mail</form><p>caf&eacute; &lt;b&gt;<section id="comments"><p>First!</section></article>
<aside>More</aside><footer>&copy; us</footer>"""


def test_main_text_of_an_article():
    assert extract_text(PAGE) == "Fish & chips\nOne two\nThree four\ncafé <b>"
    assert extract_text(None) == extract_text("") == extract_text("<html><nav>x") == ""
    assert extract_text("a < b <unclosed") == "a < b <unclosed"


@pytest.mark.parametrize(
    "page",
    [
        '<body class="one-sidebar"><article>Story</article><div class="related"><article>Card</article></div>',
        '<body><div class="content with-sidebar"><article>Story</article><div class="sidebar">More</div></div>',
        '<body><form id="page"><nav>Menu</nav><article class="no-ads">Story<form>Mail</form></article></form>',
        '<body><div class="content with-sidebar"><p>Story</p><div class="sidebar">More</div></div>',
        '<body><form><div>Story</div><div class="ad">Buy</div></form>',
        '<main class="widget"><p>Story</p></main><div id="comments"><p>A comment longer than the story</p></div>',
        '<body><p>Story</p><div class="comments-area"><p>A comment longer than the story</p></div>',
    ],
)
def test_wrappers_around_the_article_are_kept(page):
    assert extract_text(page) == "Story"


def test_texts_that_a_site_repeats_are_its_template(spark):
    page = "<body><div>Welcome to us</div><div><p>Story {0}</p><p>about {0}</p></div><div>All rights</div>"
    rows = [(i, "http://A.org/x", page.format(i)) for i in range(5)] + [(9, None, page.format(9)), (10, "http://b.org", None)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").withColumn("text", F.lit("clashes"))
    got = {r.page_id: r.text for r in with_main_text(pages).collect()}
    assert got[3] == "Story 3\nabout 3" and got[10] == ""
    assert got[9] == "Welcome to us\nStory 9\nabout 9\nAll rights"  # one page shows no template
    assert with_main_text(pages.limit(0)).count() == 0


def test_article_slots_come_from_the_site_template(spark):
    # Made-up pages: one of four also shows a teaser article that is no part of the site's template.
    page = "<body><nav>Menu</nav><article><p>Story {0}</p></article>{1}<footer>End</footer></body>"
    teaser = '<article class="teaser">Read this next</article>'
    rows = [(i, "http://site.example/a", page.format(i, teaser if i == 3 else "")) for i in range(4)]
    rows += [(9, "http://small.example/", page.format(9, teaser)), (10, None, None)]
    got = {r["page_id"]: r["text"] for r in with_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {0: "Story 0", 1: "Story 1", 2: "Story 2", 3: "Story 3", 9: "Story 9\nRead this next", 10: ""}


def test_numbered_articles_stay_beside_a_fixed_teaser(spark):
    page = """<body><article id="post-{0}" class="post-{0} post topic-{0}"><p>Story {0}</p></article>
    <article class="card">Read {0} next</article></body>"""
    rows = [(i, "http://site.example/a", page.format(i)) for i in range(4)]
    got = with_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert sorted(r["text"] for r in got) == [f"Story {i}\nRead {i} next" for i in range(4)]


def _texts(spark, pages: list[str], host: str = "site.example") -> list[str]:
    """The main text of each page of one site."""
    rows = [(i, f"http://{host}/{i}", page) for i, page in enumerate(pages)]
    found = with_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    return [r["text"] for r in sorted(found, key=lambda r: r["page_id"])]


@pytest.mark.parametrize("element", ["article", 'div class="recipe"'])
def test_articles_keep_the_texts_that_they_share(spark, element):
    # Made-up recipes: byline and headings are the same on every page, and so are menu and footer.
    page = "<body><div class='top'>Recipes</div><{1}><h1>Dish {0}</h1><p>By Ann Lee</p><h2>Ingredients</h2><ul><li>{0} eggs</ul><h2>Method</h2><p>Boil {0} minutes</{2}><div class='end'>Contact</div></body>"
    got = _texts(spark, [page.format(i, element, element.split()[0]) for i in range(6)])
    assert got == [f"Dish {i}\nBy Ann Lee\nIngredients\n{i} eggs\nMethod\nBoil {i} minutes" for i in range(6)]
    copies = _texts(spark, [f"<body><article><p>The same long story</p><p>on every page</p><p>{i}</p></article></body>" for i in range(4)])
    assert copies == [f"The same long story\non every page\n{i}" for i in range(4)]


def test_a_heading_beside_the_main_element_is_kept(spark):
    page = "<body><div><ul><li>Home {0}</ul><h1>Title {0}</h1><p>Share this</p><div>A story about {0}, told at some length</div></div></body>"
    assert _texts(spark, [page.format(i) for i in range(5)]) == [f"Title {i}\nA story about {i}, told at some length" for i in range(5)]


def test_the_template_finds_articles_without_any_names(sf001, monkeypatch):
    """On sites with enough pages the result is the same when no element or class name means anything."""
    pages = [r for r in pq.read_table(f"{sf001}/pages.parquet").to_pylist() if r["html"]]
    host = lambda r: re.sub(r"^\w+://([^/?#]*).*", r"\1", r["url"], flags=re.S).lower()
    sites = {}
    for r in pages:
        sites.setdefault(host(r), []).append(r["html"])
    want = {h: [extract_text(p) for p in site] for h, site in sites.items() if len(site) >= 6}
    for names in ("_NOT_TEXT", "_ARTICLE", "_NOT_TEXT_NAMES"):
        monkeypatch.setattr(main_text, names, frozenset())
    assert want and all(extract_text(p) != t for h, texts in want.items() for p, t in zip(sites[h], texts))
    for h, texts in want.items():
        assert [extract_text(p, _plain_template(sites[h])) for p in sites[h]] == texts


def _plain_template(pages: list[str]) -> dict:
    """A site's template by comparing occurrence vectors outright; its tokens are in order by their paths."""
    read = [main_text._tokens(*main_text.read_page(p)) for p in pages]
    vectors = {t: tuple(t in page for page in read) for page in read for t in page}
    classes = Counter(vectors.values())
    common = [t for t, v in vectors.items() if 2 * sum(v) >= len(pages) and sum(v) >= 3 and classes[v] > 1]
    letters = {t: sum(page[t][0].letters for page in read if t in page and not page[t][1]) for t in common}
    sample = {t: e for page in read for t, (e, is_text) in page.items() if not is_text}
    main = max((sample[t].depth, letters[t], t) for t in common if t in sample and 2 * letters[t] > max(letters.values()))[2]
    return {"articles": [], "token": main, "whole_page": sample[main].whole_page, "texts": [t for t in common if t not in sample]}


def test_the_distributed_template_is_the_plain_one(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet").select(main_text.host_of().alias("host"), "page_id", "html")
    sites = {}
    for r in pages.collect():
        sites.setdefault(r["host"], []).append(r["html"] or "")
    templates = {r["host"]: r["template"] for r in main_text.site_templates(pages).collect()}
    assert {h for h, site in sites.items() if len(site) >= 6} <= templates.keys()
    for h, template in templates.items():
        plain = _plain_template(sites[h])
        assert (template["token"], template["whole_page"]) == (plain["token"], plain["whole_page"])


@pytest.mark.parametrize("text", ["if a<b ", '<a x="', "<a<a", "</", "<div>", "<article><p>", "<p '>"])
def test_odd_markup_takes_no_longer_than_other_text(text):
    started = time.monotonic()
    extract_text(text * (1_000_000 // len(text)) + " end")
    assert time.monotonic() - started < 10


def test_revisits_take_the_latest_earlier_response(spark):
    day = dt.datetime(2024, 1, 1)

    def at(hours):
        return day + dt.timedelta(hours=hours)

    rows = [
        (1, "http://A.org/p?utm_source=x#top", at(0), 200, {"ETag": '"1"', "Content-Length": "9", "Date": "old"}),
        (2, "https://a.org/p/", at(5), 304, {"etag": 'W/"1"', "Date": "new", "Content-Length": "0"}),
        (3, "https://a.org/p", at(80), 304, {"etag": '"1"'}),
        (4, "https://a.org/p", at(90), 200, {"ETag": '"2"'}),
        (5, "https://a.org/p", at(90), 304, {"etag": '"1"'}),
        (6, "https://a.org/p", at(91), 304, {"etag": '"1"'}),
        (7, "https://a.org/q", at(1), 304, None),
        (8, None, at(1), 304, {}),
        (9, "https://a.org/p", None, 304, {}),
        (3, "https://a.org/p", at(80), 304, {"etag": '"1"'}),
        (10, "https://a.org/undated", None, 200, {"ETag": '"1"'}),
        (11, "https://a.org/undated", at(50), 304, {"etag": '"1"'}),
    ]
    captures = spark.createDataFrame(rows, "record_id bigint, url string, captured_at timestamp, status int, headers map<string, string>")
    got = resolve_not_modified(captures).collect()
    assert sorted((r.record_id, r.response_id, r.outcome) for r in got if r.response_id) == [
        (2, 1, "resolved"), (3, 1, "resolved"), (3, 1, "resolved"), (5, 1, "resolved")
    ]
    assert {r.record_id: r.outcome for r in got if not r.response_id} == {
        6: "changed", 7: "no response", 8: "no response", 9: "no response", 11: "no response"
    }
    assert next(r for r in got if r.record_id == 2).headers == {"etag": 'W/"1"', "date": "new", "content-length": "9"}
    url = spark.createDataFrame([("HTTP://X.org:80/a/?b=2&a=1&fbclid=3#f",)], "url string").select(canonical_url()).first()[0]
    assert url == "x.org/a?a=1&b=2"


def test_base_counts_match_brute_force(spark):
    texts = [None, "", " \n ", "a b", "x\ny\nx\n\n\nx", "é|# " * 30, " ".join("abcdefghij" * 2), "q " + "w e r t y u i o p " * 3]
    texts += ["a b c\x1cd"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    for r in with_base_counts(docs.withColumn("n_words", F.lit("clashes"))).collect():
        t = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        again = {i + k for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for k in range(8)}
        lines = [x for x in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(again)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
    assert with_quality_verdict(docs.limit(0)).count() == 0


def _fails_a_rule(t: str) -> bool:
    words, lines = re.findall(r"[^\x20\x09-\x0D]+", t), t.split("\n")
    chars, full = sum(map(len, words)), [x for x in lines if re.search(r"[^\x20\x09-\x0D]", x)]
    count = lambda pattern: len(regex.findall(pattern, t, regex.M))
    return (
        not 2 * len(words) <= chars <= 12 * len(words)
        or 10 * count(r"[#*$%&|<>]") > len(words)
        or 2 * (len(full) - len(set(full))) > len(lines)
        or 50 * len(set(words)) < len(words)
        or 10 * count(r"\p{Lu}") > 3 * chars
        or 10 * count(r"[\p{L}\p{M}]") < 6 * chars
        or 10 * count(r"^[ \t]*[-*\u2022]") > 9 * len(lines)
        or 10 * count(r"(\.\.\.|\u2026)[ \t]*$") > 3 * len(lines)
    )


def test_verdicts_match_plain_rules(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", F.lit("mine").alias("_words"))
    odd = ["good words here " * 9 + "\n" + "- point\n" * 200, "wait for it ...\n" * 3 + "a b c d e f g h i j k l m n o p " * 2, "LOUD words " * 3 + "QUIET one two three four five six seven SHOUTED AGAIN AND AGAIN"]
    docs = docs.union(spark.createDataFrame([(-i, t, "mine") for i, t in enumerate(odd, 1)], docs.schema))
    rows = with_quality_verdict(docs).collect()
    assert {r["_words"] for r in rows} == {"mine"}
    wrong = [r["doc_id"] for r in rows if r["kept"] != (not r["base_failed"] and not _fails_a_rule(r["text"]))]
    assert not wrong and 0 < sum(r["kept"] for r in rows) < len(rows)


def test_rules_are_ordered_by_rejections_per_cost(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    slow = "length(regexp_replace(repeat(text, 20), '[^#]+', '')) > 1000000 or n_words = 21"
    rules = {"slow": slow, "quick": "n_words % 5 = 0", "same again": "n_words % 10 = 0", "broad": "n_words % 5 < 3"}
    assert cascade_order(docs, rules)[-1] == "slow"
    failed = [(True, False, False), (True, True, False), (False, False, True), (True, True, False)]
    assert best_order(failed, {"a": 1.0, "b": 0.5, "c": 9.0}) == ["b", "a", "c"]
    assert best_order(failed, {"a": 1.0, "b": 0.9, "c": 2.0}) == ["a", "c", "b"]


def test_rules_agree_with_the_quality_labels(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    judged = with_quality_verdict(docs).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("n_words >= 20")
    counts = {(r.quality, r.kept): r["count"] for r in judged.groupBy("quality", "kept").count().collect()}
    assert (1, False) not in counts
    assert counts.get((0, True), 0) <= 0.1 * counts[0, False]


def test_quality_model_on_held_out_documents(spark, sf001):
    scored = quality_model.document_quality(spark, sf001)
    held = scored.where("held_out").join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").collect()
    assert len(held) > 40
    assert sum(r.predicted == r.quality for r in held) >= 0.95 * len(held)
    model = quality_model.AttentionModel().fit([quality_model.passage_features(b"a b"), quality_model.passage_features(None)], [1, 0])
    assert 0 <= model.score(quality_model.passage_features(b"")) <= 1


def test_quality_model_learns_from_every_passage(spark, monkeypatch):
    sizes = []
    monkeypatch.setattr(quality_model.AttentionModel, "fit", lambda model, bags, labels: sizes.extend(map(len, bags)) or model)
    docs = spark.createDataFrame([(1, "word " * 6_400)], "doc_id bigint, text string")
    quality_model.train_quality_model(docs, spark.createDataFrame([(1, 1)], "doc_id bigint, quality int"))
    assert sizes == [100]


def test_mixture_reaches_its_weights(spark):
    rows = [(i, "big" if i % 10 else "small", "x" * 10) for i in range(20_000)] + [(-1, None, None), (-2, "big", "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    rates = {r.source: r.rate for r in repetition_rates(docs, {"big": 1, "small": 1}).collect()}
    assert rates["big"] == pytest.approx(5 / 9) and rates["small"] == pytest.approx(5) and rates[None] == 1
    mixed = mix_sources(docs, {"big": 1, "small": 1})
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["small"] == pytest.approx(10_000, rel=0.05) and counts["big"] == pytest.approx(10_000, rel=0.05)
    assert sorted(mixed.select("doc_id", "copy").collect()) == sorted(mix_sources(docs, {"big": 1, "small": 1}).select("doc_id", "copy").collect())
    assert mix_sources(docs.limit(0)).count() == 0


def test_rows_without_an_id_are_mixed_one_by_one(spark):
    docs = spark.createDataFrame([(None, "web", f"text {i:04}") for i in range(2_000)], "doc_id bigint, source string, text string")
    mixed = [(r["text"], r["copy"]) for r in mix_sources(docs).collect()]
    assert len(mixed) == pytest.approx(2_000, rel=0.1)
    assert len({text for text, _ in mixed}) == pytest.approx(2_000 * 0.632, rel=0.1)
    assert [text for text, _ in mixed] != sorted(text for text, _ in mixed)


def test_shards_are_equally_full_and_gapless(spark):
    rows = [(i,) for i in range(2_003)] + [(5,), (5,), (None,)]
    docs = spark.createDataFrame(rows, "doc_id bigint").withColumn("shard", F.lit("clashes"))
    shards = {}
    for r in assign_shards(docs, 7).collect():
        shards.setdefault(r.shard, []).append(r.slot)
    assert len(shards) == 7 and {len(s) for s in shards.values()} <= {286, 287}
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert assign_shards(docs.limit(0)).count() == 0


def test_rows_without_an_id_or_with_one_id_fill_shards_evenly(spark):
    rows = [(None, f"text {i}") for i in range(500)] + [(7, "same")] * 300 + [(i, None) for i in range(100, 303)]
    got = assign_shards(spark.createDataFrame(rows, "doc_id bigint, text string"), 8).collect()
    slots = {}
    for row in got:
        slots.setdefault(row["shard"], []).append(row["slot"])
    assert len(got) == len(rows) and len(slots) == 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_copies_of_a_document_get_distant_slots(spark):
    got = assign_shards(spark.createDataFrame([(i // 3,) for i in range(3_000)], "doc_id bigint"), 7).collect()
    at = {(r["shard"], r["slot"]): r["doc_id"] for r in got}
    assert len(at) == 3_000
    assert not [place for place, doc in at.items() if doc in (at.get((place[0], place[1] + d)) for d in range(1, 50))]


def test_most_documents_stay_when_a_shard_is_added():
    def homes(shards):
        nodes = [(p, s) for p, s in ring_nodes(shards, 128)]
        held = [0] * len(nodes)
        keys = [int(k * 2**32 / 50_000) for k in range(50_000)]
        arcs = []
        at = 0
        for key in keys:
            while at < len(nodes) and nodes[at][0] < key:
                at += 1
            arcs.append((at % len(nodes), held[at % len(nodes)]))
            held[at % len(nodes)] += 1
        ranges = {}
        for arc, rank, shard, _ in settle_overflow([s for _, s in nodes], held, shards):
            ranges.setdefault(arc, []).append((rank, shard))
        return [max(r for r in ranges[a] if r[0] <= k)[1] for a, k in arcs]

    moved = sum(a != b for a, b in zip(homes(20), homes(21)))
    assert moved < 0.2 * 50_000


def test_context_limits_match_brute_force(spark):
    vocabulary = b"\n".join(base64.b64encode(bytes([b])) + b" %d" % b for b in range(256))
    texts = [None, "", "ab", "abc", "é", "ab", "x" * 5000]
    count = token_lengths.token_counter(vocabulary)
    docs = spark.createDataFrame([(t,) for t in texts], "text string").select(count("text").alias("n_tokens"))
    lengths = [len((t or "").encode()) for t in texts]
    got = token_lengths.context_limits(docs).collect()
    assert {r.n_tokens for r in got} == set(lengths)
    for r in got:
        within = [n for n in lengths if n <= r.n_tokens]
        assert (r.documents, r.documents_within, r.tokens_within) == (lengths.count(r.n_tokens), len(within), sum(within))
        assert r.tokens_truncated == sum(min(n, r.n_tokens) for n in lengths) and r.total_tokens == sum(lengths)
    assert token_lengths.context_limits(docs.limit(0)).count() == 0


def test_tokens_of_very_long_runs():
    """Five million equal characters, and shorter runs whose count the tokenizer itself can tell."""
    pairs = [b" ", b"\n", b"a"]
    ranks = [bytes([b]) for b in range(256)] + [c * n for n in (2, 4, 8) for c in pairs] + [b" a"]
    vocabulary = b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(ranks))
    count, own = token_lengths.count_tokens, token_lengths._encoding(vocabulary).encode_ordinary
    for c in " \na":
        assert count(c * 5_000_000, vocabulary) == 625_000
    for run in (" " * 30_001, "\n" * 30_001, " \n\u3000" * 10_001, "\x1c" * 20_000, "a" * 30_001):
        for text in (run, run + "a", "a" + run, f"b a{run}a 'll{run}{run}!", f"{run}\na", f"a\n{run} a"):
            assert count(text, vocabulary) == len(own(text))
    assert count("", vocabulary) == 0


def test_a_missing_vocabulary_is_named(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        token_lengths.read_vocabulary()


def test_columns_of_the_caller_are_kept_whatever_their_names(spark):
    """Every operator's helper names, tried as columns of the input, next to a map column."""
    names = ["source", "_source", "_count", "_order", "copy", "of_source", "steps", "place", "_point", "_rank", "point", "doc", "arc", "range", "rank", "content", "_text", "_host", "_template", "page", "host", "template"]
    rows = [(i, f"some words of text {i} " * 8, *["mine"] * len(names), {"a": "mine"}) for i in range(60)]
    docs = spark.createDataFrame(rows, f"doc_id bigint, text string, {', '.join(f'`{n}` string' for n in names)}, tags map<string, string>")

    def check(found, *replaced):
        rows = found.collect()
        assert rows and all(r[n] == "mine" for r in rows for n in names if n not in replaced)
        assert all(r["tags"] == {"a": "mine"} for r in rows)

    check(mix_sources(docs), "copy")
    check(mix_sources(docs, copy="number"))
    check(assign_shards(docs, 3))
    check(one_of_each_group(docs))
    pages = docs.withColumns({"page_id": F.col("doc_id"), "url": F.lit("http://a.example/"), "html": F.col("text")})
    check(with_main_text(pages))
