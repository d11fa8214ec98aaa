"""Corpus operators against plain Python versions. All rows are made up for the tests, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from flowcast.llm import chat, exact_dedup, html_text, language_model, mixing, packing, quality, running_text, sharding, simhash, vectors
from flowcast.llm.components import components
from flowcast.llm.queries import tokenizer_file
from flowcast.llm.selection import selected

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, shard int, bits string"


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice(["an", "the", "or", "ti", "es", "wh"]) for _ in range(1 + r.randrange(vocabulary) % 4)) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    base = [prose(k, 40 + 7 * k) for k in range(40)]
    near = [base[0] + f" {k}" for k in range(25)] + [base[3].replace("the", "The")]
    odd = [None, "", "  \n\t ", "one", "é ü 漢字  x", prose(99, 30000), "same same", "same\tsame", "samesame"]
    return base + near + odd + base[:10] + [base[1]] * 30


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, "en", None if k % 7 == 0 else f"s{k % 3}", 0, 1, "x") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_components_match_union_find(spark):
    r = random.Random(1)
    links = [(r.randrange(300), r.randrange(300)) for _ in range(180)] + [(5, 5), (None, 3)] + [(400, k) for k in range(401, 480)]
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        if a is not None:
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {x: find(x) for x in root if find(x) != x}


def test_exact_duplicates(docs, texts, nothing):
    groups = defaultdict(list)
    for k, t in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), k))
    want = {k: (min(g)[1], len(g), hashlib.sha256(n.encode()).hexdigest()) for n, g in groups.items() for _, k in g}
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["text_sha256"]) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert got == want
    assert exact_dedup.exact_duplicates(nothing).count() == 0


def test_chunks_cover_the_text_and_depend_on_nearby_bytes():
    data = random.Random(3).randbytes(200_000)
    ends = exact_dedup.chunk_ends(data)
    assert ends[-1] == len(data) and ends == sorted(set(ends))
    moved = exact_dedup.chunk_ends(b"some more" + data)
    assert len({e + 9 for e in ends} & set(moved)) > len(ends) * 0.8
    assert exact_dedup.chunk_ends(b"") == [] and exact_dedup.chunk_ends(b"x" * 50_000)[-1] == 50_000


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_components(docs, texts, nothing):
    prints = [plain_fingerprint(t) for t in texts]
    label = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for a in range(len(texts)):
            for b in range(a):
                if label[a] != label[b] and (prints[a] ^ prints[b]).bit_count() <= 3:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    got = {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in simhash.simhash_components(docs).collect()}
    assert got == {k: (p, c) for k, (p, c) in enumerate(zip(prints, label))}
    assert simhash.simhash_components(nothing).count() == 0


def test_large_buckets_lose_no_link(spark, monkeypatch):
    """Shards of ten rows, and many fingerprints that share most bits."""
    monkeypatch.setattr(simhash, "SHARD", 10)
    r = random.Random(5)
    centre = r.getrandbits(64)
    bits = list({centre ^ sum(1 << r.randrange(64) for _ in range(r.randrange(7))) for _ in range(300)})
    signed = [b - (1 << 64) if b >> 63 else b for b in bits]
    found = components(simhash.links_within(spark.createDataFrame(list(enumerate(signed)), "node bigint, bits bigint"), 3))
    got = {r["node"]: r["component"] for r in found.collect()}
    label = list(range(len(bits)))
    for _ in range(len(bits)):
        before = list(label)
        for a in range(len(bits)):
            label[a] = min(label[b] for b in range(len(bits)) if (bits[a] ^ bits[b]).bit_count() <= 3)
        if label == before:
            break
    assert [got.get(k, k) for k in range(len(bits))] == label


def test_mixing_reaches_its_targets(docs, texts, nothing):
    sizes = mixing.word_counts(docs).cache()
    targets = mixing.source_targets(sizes)
    rows = mixing.mix_sources(sizes, mixing.plan_mixture(sizes, targets)).collect()
    size = {k: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for k, t in enumerate(texts)}
    assert {r["doc_id"]: r["size"] for r in rows} == size
    want = {r["source"]: r["target"] for r in targets.collect()}
    assert abs(sum(want.values()) - 1.5 * sum(size.values())) < 1e-6
    for source, target in want.items():
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - target) <= max(r["size"] for r in own) / 2
        assert target <= 2 * own[0]["source_size"] + 1e-9 and all(r["taken"] <= 2 * r["size"] for r in own)
    assert mixing.mix_sources(mixing.word_counts(nothing), mixing.plan_mixture(mixing.word_counts(nothing), mixing.source_targets(mixing.word_counts(nothing)))).count() == 0


def test_pareto_order_prefers_likely_documents(spark):
    rows = spark.range(4000).select("id", (F.col("id") % 2 + 1).alias("weight"))
    place = mixing.pareto_order(F.lit(0.3), F.col("id"), 1, F.col("weight"))
    first = rows.withColumn("place", place).orderBy("place").limit(1200).groupBy("weight").count().collect()
    taken = {r["weight"]: r["count"] for r in first}
    assert 1.3 < taken[2] / taken[1] < 2


def test_tokens_of_odd_letters():
    import pyarrow as pa
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file())
    odd = ["İ. İ, x", "É. é,", "e\u0301. E\u0301,", "a.b, C.", "ẞ. ΑΣ.", "x\u00a0y. \u2028z", "'S it's.", ""]
    got = packing.tokenized(pa.array(odd), packing.WordIds(tokenizer), end=2)
    assert [x.tolist() for x in got] == [tokenizer.encode(t, add_special_tokens=False).ids + [2] for t in odd]


def test_packing_round_trip(docs, texts, nothing):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file())
    pieces = packing.pack_documents(docs, tokenizer_file(), context=1024).collect()
    whole = defaultdict(dict)
    sequences = defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p["ids"], "<u4")
        assert len(ids) == p["length"] > 0
        whole[p["doc_id"]][p["start"]] = ids
        sequences[p["sequence_id"]].append((p["offset"], p["length"], p["context"]))
    for k, text in enumerate(texts):
        got = np.concatenate([whole[k][s] for s in sorted(whole[k])])
        assert got.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
    for parts in sequences.values():
        at = 0
        for offset, length, _ in sorted(parts):
            assert offset == at
            at += length
        assert at == parts[0][2] <= 1024 and at & (at - 1) == 0
    assert packing.pack_documents(nothing, tokenizer_file()).count() == 0


def test_shards_are_even_and_keep_copies_together(docs, texts, nothing):
    rows = sharding.assign_shards(docs, shards=6).collect()
    counts = Counter(r["shard"] for r in rows)
    assert len(rows) == len(texts) and max(counts.values()) - min(counts.values()) <= 1 and len(counts) == 6
    for shard, n in counts.items():
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(n))
    for r in rows:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 16, zlib.crc32(data))
    pairs = defaultdict(set)
    for r in rows:
        pairs[texts[r["doc_id"]] or ""].add(r["shard"])
    small = [p for t, p in pairs.items() if texts.count(t) == 2]
    assert sum(len(p) == 1 for p in small) >= 0.8 * len(small)
    assert sharding.assign_shards(nothing).count() == 0


def test_shards_of_copies_only(spark):
    rows = sharding.assign_shards(spark.createDataFrame([(k, f"text {k % 600}") for k in range(1200)], "doc_id bigint, text string"), shards=10).collect()
    assert set(Counter(r["shard"] for r in rows).values()) == {120}
    homes = defaultdict(set)
    for r in rows:
        homes[r["doc_id"] % 600].add(r["shard"])
    assert sum(len(h) > 1 for h in homes.values()) < 10  # fewer than there are shards


def test_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "SHARD", 16)
    r = np.random.default_rng(2)
    base = r.standard_normal((30, 24))
    rows = [(k, (base[k % 30] + r.standard_normal(24) * 0.12 * (k % 3 > 0)).astype(np.float32).tolist(), k % 2) for k in range(240)]
    odd = [(900, None, 1), (901, [0.0] * 24, 1), (902, [float("nan")] * 24, 1), (903, rows[0][1], None), (904, [None, 1.0], 1), (905, [], 1), (906, [3.0], 1), (907, [9.0], 1)]
    schema = "vec_id bigint, embedding array<float>, label int"
    got = {x["vec_id"]: x for x in vectors.linked_vectors(spark.createDataFrame(rows + odd, schema)).collect()}
    unit = np.array([v for _, v, _ in rows], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([x[2] for x in rows])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    links = np.array([got[k]["n_links"] for k in range(240)])
    assert near.sum() > 100 and (links <= near.sum(axis=1)).all() and links.sum() >= 0.99 * near.sum()
    assert all(got[k]["n_links"] == 0 and got[k]["kept"] for k in range(900, 906))
    assert (got[906]["n_links"], got[907]["component_id"], got[907]["kept"]) == (1, 906, False)
    assert vectors.linked_vectors(spark.createDataFrame([], schema)).count() == 0


def test_chat_round_trip_of_all_layouts(spark):
    tricky = "a</s> <\\|x [INST]\\ [\\\\/INST] <s><|text|>\\ é"
    turns = [("user", tricky), ("assistant", "<"), ("assistant", ""), ("user", None), ("assistant", "|turn|>" + tricky)]
    want = [(r, t or "") for r, t in turns]
    layouts = {
        "messages array<struct<role:string,content:string>>, text string": [(1, turns, "other")],
        "turn int, role string, text string, prompt string": [(1, k, r, t, "other") for k, (r, t) in reversed(list(enumerate(turns)))],
    }
    for fields, rows in layouts.items():
        formatted = chat.format_turns(chat.canonical_turns(spark.createDataFrame(rows, "conv_id bigint, " + fields)))
        row = formatted.select(chat.read_turns(F.col("formatted")).alias("t"), chat.read_learned(F.col("formatted"), F.col("loss_spans")).alias("l")).first()
        assert [tuple(x) for x in row["t"]] == want
        assert row["l"] == "".join(t for r, t in want if r == "assistant")
    asked = spark.createDataFrame([(1, "do", "this", "done"), (2, "do", None, None)], "conv_id bigint, instruction string, input string, output string")
    assert [[tuple(t) for t in r["turns"]] for r in chat.canonical_turns(asked).orderBy("conv_id").collect()] == [
        [("user", "do\nthis"), ("assistant", "done")],
        [("user", "do"), ("assistant", "")],
    ]
    with pytest.raises(ValueError):
        chat.canonical_turns(spark.range(1))


def test_main_text():
    page = """<html><head><title>t</title><script>var a = "<p>no</p>";</script></head><body><header>Site, name.</header><nav><li>Home</nav>
    <div class="cookie-notice"><p>We use cookies, as others do.</p></div><div class="layout"><main><h1>Title &amp; more</h1><p>First   part, with <b>bold</b>
    words.<p>Second &eacute; part, and more.<ul><li>A point.<li>Another one.</ul><form><p>Your name, please.</p></form></main>
    <aside><p>Read this, too.</p></aside><section id="comments"><p>Nice, very nice.</p></section></div><footer>&copy; us</footer></body></html>"""
    assert html_text.main_text(page).split("\n") == ["Title & more", "First part, with bold words.", "Second é part, and more.", "A point.", "Another one."]
    assert html_text.main_text("") == "" and html_text.main_text("<p>a < b, c") == "a < b, c"


def test_short_parts_of_a_long_article():
    text = "".join(f"<p>{prose(k, 70).capitalize()}, and so on. More, then.</p>" for k in range(40))
    inner = """<ul><li>A short point<li>Another</ul><table><caption>Sizes</caption><tr><th>Name<th>cm<tr><td>Oak<td>900</table>
    <blockquote>Well said</blockquote><figure><img src="x"><figcaption>An oak</figcaption></figure>"""
    short = ["A short point", "Another", "Sizes", "Name", "cm", "Oak", "900", "Well said", "An oak"]
    menu = "<ul><li><a href='/'>Home</a><li><a href='/b'>Blog</a></ul>"
    for page in (f"{menu}<article>{text}{inner}</article>", f"{menu}<div><div>{text}</div>{menu}</div>{menu}", f"{menu}<div>{text}{inner}{menu}</div>", f"{menu}{text}{inner}"):
        lines = html_text.main_text(f"<html><body>{page}</body></html>").split("\n")
        assert len(lines) == 40 + len(short) * (inner in page) and lines[40:] == short * (inner in page)


def test_names_of_elements_around_the_article():
    text, rest = "<h1>Oaks</h1><p>They grow old, and tall.</p><p>They are trees, too.</p>", "<div class='comment-list'><p>Nice, very nice.</p></div>"
    want = ["Oaks", "They grow old, and tall.", "They are trees, too."]
    for name in ("layout has-sidebar", "no-comments", "widget", "search-page", "ad"):
        for inner in (f"<article>{text}</article>", f"<main><div class='{name}'>{text}</div></main>", text):
            for page in (f"<div class='{name}'>{inner}{rest}</div>", f"<form id=all><div class='{name}'>{inner}</div>{rest}</form>"):
                assert html_text.main_text(f"<html><body>{page}</body></html>").split("\n") == want, page
    long = "<p>All of this is in the widget, as it happens.</p>" * 20
    assert html_text.main_text(f"<main><h1>Oaks</h1><div class='widget'>{long}</div></main>").count("\n") == 20
    assert html_text.main_text(f"<main><article>{text}</article><div class='comments'>{rest * 9}</div></main>").split("\n") == want


def test_quality_against_labels(spark, sf001):
    documents = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    judged = quality.quality_scores(documents).join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()
    kept = {r["quality"]: r["kept"] for r in judged}
    assert kept[1] > 0.98 and kept[0] < 0.1


def test_repeats_late_in_a_long_text_count():
    fresh = " ".join(f"w{k}x" for k in range(1500)).encode()
    variety = quality.RULES.index("variety")
    assert quality.describe(fresh)[0][variety] == quality.GOOD
    assert quality.describe(fresh + b" one two" * 20000)[0][variety] == quality.BAD


def test_quality_of_odd_rows(docs, texts, nothing):
    assert quality.quality_scores(docs).where("bad between 0 and 1").count() == len(texts)
    assert quality.quality_scores(nothing).count() == 0


def test_selection_decides_per_row(spark):
    rows = [(1, "good"), (1, "bad and long"), (1, "good too"), (2, "bad"), (None, "good"), (None, "fine"), (None, "bad"), (None, "fine")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = selected(table, lambda d: d.select("doc_id", (~F.col("text").startswith("bad")).alias("kept"))).collect()
    assert Counter(map(tuple, kept)) == Counter(r for r in rows if not r[1].startswith("bad"))
    distinct = selected(table, exact_dedup.exact_duplicates).collect()
    assert sorted(r["text"] for r in distinct) == sorted({t for _, t in rows}) and (1, "good") in map(tuple, distinct)


def test_text_scores(docs, texts, nothing):
    rows = {r["doc_id"]: r for r in language_model.score_texts(docs).collect()}
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [""] for t in texts]
    held = [zlib.crc32(str(k).encode()) % 7 == 2 for k in range(len(texts))]
    counts = Counter(t for k, ts in enumerate(tokens) if not held[k] for t in ts)
    n, v = sum(counts.values()), len(counts)
    for k, ts in enumerate(tokens):
        r = rows[k]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (held[k], len(ts), sum(t in counts for t in ts), n)
        assert r["base_score"] == pytest.approx(sum(np.log10((counts[t] + 1) / (n + v + 1)) for t in ts))
        assert r["score"] < 0
    assert language_model.score_texts(nothing).count() == 0


def test_spelling_is_a_distribution():
    """All one-byte continuations of a word have probabilities that sum to one."""
    import pyarrow as pa

    r = np.random.default_rng(1)
    model = language_model.Model(
        r.uniform(0, 9, (language_model.PREDICTORS, language_model.SLOTS, 2)).astype(np.float32),
        r.uniform(0, 0.4, (language_model.GATES, language_model.INPUTS)).astype(np.float32),
        r.uniform(0.1, 0.9, (8, language_model.REFINED)),
    )
    steps = language_model._spelled(pa.array([chr(k) for k in range(33, 127)]), np.zeros(94, np.int32))
    first = steps.place == 0
    total = 0.0
    for byte in range(256):
        one = language_model.Spelling(np.array([byte], np.uint8), np.array([0]), steps.contexts[:, first][:, :1], np.array([0]), np.array([0]))
        p = 1.0
        for bit, value, slots in language_model._bits(one):
            x, gate = language_model._inputs(model.counts, slots, bit, one.place)
            logit = np.einsum("ij,ij->i", x, model.weights[gate])
            q = (language_model._probability(logit) + model.refined[bit, language_model._step(logit)]) / 2
            p *= float(q[0] if value[0] else 1 - q[0])
        total += p
    assert total == pytest.approx(1)


def test_special_tokens_in_any_case():
    import pyarrow as pa
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file())
    special = [x.content for x in tokenizer.get_added_tokens_decoder().values()]
    texts = [f"A {form(x)}. b{form(x)}C" for x in special for form in (str, str.upper, str.title)]
    got = packing.tokenized(pa.array(texts), packing.WordIds(tokenizer), end=2)
    assert special and [x.tolist() for x in got] == [tokenizer.encode(t, add_special_tokens=False).ids + [2] for t in texts]


def test_quality_with_one_id_for_all_rows(spark):
    good = [prose(k, 60) + "." for k in range(60)]
    bad = ["!! $$ %% ## | | " * 20 + str(k) for k in range(30)]
    for doc_id in (7, None):
        rows = spark.createDataFrame([(doc_id, t) for t in good + bad], "doc_id bigint, text string")
        assert quality.quality_scores(rows, sample=40).where("kept").count() == len(good)


@pytest.mark.parametrize("doc_id", [None, 5])
def test_mixing_without_distinct_ids(spark, doc_id):
    texts = [prose(k, 20 + k % 9) for k in range(300)]
    rows = spark.createDataFrame([(doc_id, t, "abc"[k % 3]) for k, t in enumerate(texts)], "doc_id bigint, text string, source string")
    sizes = mixing.word_counts(rows).cache()
    plan = mixing.plan_mixture(sizes, mixing.source_targets(sizes), preference="weight")
    taken = mixing.mix_sources(sizes, plan, preference="weight").groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    words = sum(len(t.split()) for t in texts)
    # The first source would get 3/6 of 1.5 times all words, but has only a third of them, to be taken twice at most.
    want = {"a": 2 * sum(len(t.split()) for t in texts[::3])}
    want |= {s: (1.5 * words - want["a"]) * w / 3 for s, w in (("b", 1), ("c", 2))}
    for r in taken:
        assert r["target"] == pytest.approx(want[r["source"]]) and abs(r["taken"] - r["target"]) <= 14


def test_each_row_follows_the_layout_that_it_fills(spark):
    fields = "conv_id bigint, messages array<struct<role:string,content:string>>, prompt string, response string"
    rows = spark.createDataFrame([(1, [("user", "a")], None, None), (2, None, "b", "c"), (3, [], "d", None), (4, None, None, None)], fields)
    got = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in chat.canonical_turns(rows).collect()}
    assert got == {1: [("user", "a")], 2: [("user", "b"), ("assistant", "c")], 3: [("user", "d"), ("assistant", "")], 4: []}


def test_odd_tags_lose_no_text():
    long = "A long sentence, with some words. " * 5
    for part, text in {
        "<p title=it's>One, two.</p><p>It's three.</p>": ["One, two.", "It's three."],
        '<p title="x"">One, two.</p>': ["One, two."],
        '<h2 class="header">Head</h2><div class="section-header">Two, three.</div><p class="search">Four, five.</p>': ["Head", "Two, three.", "Four, five."],
        "<p>So <math><mi>x</mi></math> holds.</p>": ["So x holds."],
        "<p>One, two.</p><!-- never closed <p>no</p>": ["One, two."],
    }.items():
        assert html_text.main_text(f"<article><p>{long}</p>{part}").split("\n") == [long.strip(), *text], part


@pytest.mark.parametrize("tag", ["<a ", "<div>", "<ul>", "<p>", "<div class=ad>", "<li><div>", '<a b="', "<a b='\">", "<!--", "<b", "</ul><div>"])
def test_long_pages_of_unclosed_tags(tag):
    import time

    began = time.process_time()
    for end in ("", ">"):
        html_text.main_text("<p>One, two.</p>" + tag * (250_000 // len(tag)) + end)
    assert time.process_time() - began < 5


def test_pages_as_a_table(spark):
    rows = [(1, "u", "<body><p>One, two.</p></body>", "x"), (1, None, None, "x"), (None, "u", "", "x")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    assert Counter(map(tuple, html_text.extract_text(pages).collect())) == Counter([(1, "u", "One, two."), (1, None, ""), (None, "u", "")])
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_codes_of_running_text_are_a_distribution():
    """After any words, the probabilities of all frequent words and of a rare one sum to one."""
    import pyarrow as pa

    r = np.random.default_rng(2)
    counts = r.integers(1, 1000, 40)
    reader = running_text.Reader(pa.array([f"w{k}" for k in range(39)]), *running_text.prefix_code(counts), 14)
    assert (counts[np.argsort(reader.lengths, kind="stable")][0]) > np.median(counts)
    shape = (running_text.PREDICTORS, 1 << 14)
    mix = running_text.Mix(r.normal(size=shape), r.integers(0, 4, 1 << 14), r.uniform(0, 0.5, (running_text.GATES, running_text.INPUTS)), r.uniform(0.1, 0.9, (8, running_text.REFINED)))
    last = np.arange(40)
    texts = np.stack([np.full(40, 7), np.full(40, 39), last], axis=1)
    logs = running_text.token_logs(texts.ravel(), np.full(40, 3), np.zeros(40, np.int64), reader, mix).reshape(40, 3)
    assert (10 ** logs[:, 2]).sum() == pytest.approx(1)
    # A text's logs don't depend on the texts joined before it.
    alone = running_text.token_logs(texts[5], np.array([3]), np.zeros(1, np.int64), reader, mix)
    assert alone == pytest.approx(logs[5])


def test_words_reach_each_task_in_one_row(monkeypatch):
    """A task gets what is known of its words together, at the places where it lists them."""
    import pyarrow as pa

    at = pa.array([[(5 << 32) | 1, 2], [0], [(5 << 32) | 0, 1]], pa.list_(pa.int64()))
    ranks, known, logs = np.array([7, 8, 9]), np.array([70, 80, 90]), np.array([-0.7, -0.8, -0.9])

    def told():
        return [(r["task"], sorted(np.frombuffer(r["entries"], language_model.ENTRY).tolist())) for b in language_model.entries_by_task(at, ranks, known, logs) for r in b.to_pylist()]

    own = {0: [(0, 8, 80, -0.8), (1, 9, 90, -0.9), (2, 7, 70, -0.7)], 5: [(0, 9, 90, -0.9), (1, 7, 70, -0.7)]}
    assert told() == list(own.items())
    monkeypatch.setattr(language_model, "SORTED", 2)  # more entries than are sorted together
    parts = told()
    assert {k: sorted(e for task, es in parts if task == k for e in es) for k in own} == own


def test_word_order_changes_the_score(spark):
    words = "one two three four five six seven eight".split()
    held = [k for k in range(400) if zlib.crc32(str(k).encode()) % 7 == 2]
    r = random.Random(3)
    rows = [(k, " ".join(words * 20 if k != held[0] else r.sample(words * 20, 160))) for k in range(400)]
    scores = {x["doc_id"]: x for x in language_model.score_texts(spark.createDataFrame(rows, "doc_id bigint, text string")).where("held_out").collect()}
    mixed, ordered = scores[held[0]], scores[held[1]]
    assert mixed["base_score"] == pytest.approx(ordered["base_score"])
    assert ordered["score"] > mixed["score"] / 3 and ordered["score"] > ordered["base_score"] / 3


def test_classes_are_learned_from_all_documents(spark):
    """Few documents in a script of their own have a class, however many others there are."""
    rows = [(k, "plain words of a text") for k in range(6000)] + [(k, "слова другого языка") for k in range(6000, 6004)]
    held = [zlib.crc32(str(k).encode()) % 7 == 2 for k, _ in rows]
    assert not all(held[6000:])
    centres = language_model.find_classes(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3))
    own = language_model.byte_shares(rows[-1][1].encode())
    assert ((centres - own) ** 2).sum(axis=1).min() < 1e-12
