"""Corpus operators against brute-force versions and exact round trips, on small made-up rows."""

from __future__ import annotations

import base64
import gzip
import random
from urllib.parse import quote

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lodgeguard.llm import chat, decontamination, line_dedup, mixing, ngram_join, secret_scan, suffix_dedup, toxicity, url_filter, vector_search
from lodgeguard.sources.intermediate import stored

SCHEMA = "doc_id long, text string, source string, __id string, id int"


def corpus() -> list[tuple]:
    """Random texts with copies, near copies, an empty, a null and a long repetitive text."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(60)]
    long = " ".join(rng.choices(words, k=80))
    near = [" ".join("new" if i == at else w for i, w in enumerate(long.split())) for at in range(0, 80, 2)]
    texts += [long, long, *near, None, "", "  \n ", "é" * 300, "ab " * 2000, texts[3] + "\n" + long]
    return [(i, t, None if i % 7 == 0 else f"s{i % 3}", "x", i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3)


def test_similarity_classes_equal_all_pairs(docs):
    sets = {}
    for i, text, *_ in corpus():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    rows = ngram_join.similarity_classes(docs, width=3, percent=90).collect()
    assert {r[0]: (r[1], r[2]) for r in rows} == {i: (len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize("percent", [80, 90])
def test_spared_signatures_lose_no_link(percent):
    rng = random.Random(percent)
    for n in (30, 90, 400, 1500):
        for _ in range(40):
            a = np.array([rng.getrandbits(63) for _ in range(n)], np.uint64)
            most = ngram_join.max_difference(n, percent) // 2
            b = np.concatenate((a[rng.randint(0, most):], np.array([rng.getrandbits(63) for _ in range(rng.randint(0, most))], np.uint64)))
            if 100 * len(np.intersect1d(a, b)) < percent * len(np.union1d(a, b)):
                continue
            kept = []
            for one in (a, b):
                signatures, spare = ngram_join.part_signatures(np.unique(one), percent)
                by_kind = {}
                for signature in sorted(signatures.tolist()):  # any order common to all sets will do
                    by_kind.setdefault(signature % 64, []).append(signature)
                for code in spare:
                    del by_kind[code % 64][:code // 64]
                kept.append({s for own in by_kind.values() for s in own})
            assert kept[0] & kept[1]


def test_repeated_passages_equal_string_counts(docs):
    texts = {i: (t or "").encode() for i, t, *_ in corpus()}
    counts: dict[bytes, int] = {}
    for t in texts.values():
        for k in range(len(t) - 199):
            counts[t[k:k + 200]] = counts.get(t[k:k + 200], 0) + 1
    expected = {}
    for i, t in texts.items():
        gone = {p for k in range(len(t) - 199) if counts[t[k:k + 200]] > 1 for p in range(k, k + 200)}
        if gone:
            expected[i] = bytes(b for p, b in enumerate(t) if p not in gone)
    got = suffix_dedup.repeated_passages(docs).collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in got} == expected


def test_benchmark_hits_and_removal(spark):
    item = "one two three four five six seven eight nine ten eleven"
    bench = spark.createDataFrame([("a", item), ("b", "short item"), ("c", None), ("d", "")], "item_id string, text string")
    rows = spark.createDataFrame([(1, "x " + item.upper() + ", y z q w e r t u i o p k l"), (2, "a short  item!"), (3, None), (4, "item short")], "doc_id long, text string")
    hits = {r["doc_id"]: (r["hit_words"], r["items"]) for r in decontamination.benchmark_hits(rows, bench).collect()}
    assert hits == {1: (list(range(1, 12)), ["a"]), 2: ([1, 2], ["b"]), 3: ([], []), 4: ([], [])}
    left = {r["doc_id"]: r["text"] for r in decontamination.decontaminated(rows, bench).collect()}
    assert set(left) == {1, 3, 4} and "FIVE" not in left[1] and left[1].startswith("x")


def test_removal_does_not_depend_on_how_items_are_dealt(spark, monkeypatch):
    passage = [f"p{i}" for i in range(14)]
    items = [("short", " ".join(passage[5:7])), ("long", " ".join(passage)), ("other", "not in any text")]
    own = [f"w{i}" for i in range(20)]
    rows = spark.createDataFrame([(1, " ".join(own[:10] + passage + own[10:])), (2, " ".join(own[:13] + passage)), (3, None)], "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id string, text string").coalesce(1)
    for words in (1, 1000):
        monkeypatch.setattr(decontamination, "SHARD_WORDS", words)
        left = {r["doc_id"]: r["text"] for r in decontamination.decontaminated(rows, bench).collect()}
        assert left.keys() == {1, 3} and left[1].split() == own


def test_toxicity_separates_made_up_insults():
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(3, 8))) for _ in range(500)]
    plain = [" ".join(rng.choices(words, k=60)).encode() for _ in range(300)]
    bad = [b" grumblefoot ".join([t[:90], t[90:180], t[180:]]) for t in plain[:100]]
    model = toxicity.fit_classifier(bad[:60], plain[100:200])
    assert min(map(model.score, bad[60:])) >= toxicity.TOXIC > max(map(model.score, plain[200:]))
    assert model.score(None) == model.score(b"") == 0


def test_rare_insults_are_learned_beside_frequent_ones():
    rng = random.Random(2)
    words = [b" " + "".join(rng.choices("abcdefgh", k=rng.randint(3, 8))).encode() + b" " for _ in range(500)]
    plain = [rng.choices(words, k=300) for _ in range(2200)]
    # Made-up insults: one in every toxic text, the other in 8 of 200.
    bad = [[*text[:150], b" grumblefoot ", *text[150:], *[b" zottelkopf "] * (i < 8)] for i, text in enumerate(plain[:200])]
    found = b"".join(toxicity.typical_passages(bad, plain[200:]))
    assert b" grumble" in found and b" zottel" in found


def test_mix_meets_targets(docs):
    rows = mixing.mixed(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(rows) == docs.count() and all(0 <= r["taken"] <= 3 * r["size"] for r in rows)
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
    assert mixing.mixed(docs.limit(0)).count() == 0


def test_budget_that_ends_with_a_document(spark):
    rows = [(i, "word", "a") for i in range(300)] + [(i, "two words", "b") for i in range(300, 400)]
    taken = mixing.mixed(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("doc_id < 300").collect()
    assert sum(r["taken"] for r in taken) == round(taken[0]["target"]) < 300


def test_secrets_inside_encodings():
    secret = "token=abcd1234efgh"  # made up
    packed = base64.b64encode(gzip.compress(secret.encode())).decode()
    for layer in (base64.b64encode(secret.encode()).decode(), packed, quote(packed, safe="")):
        text = f"é {layer} end"
        assert ("assign", 2, 2 + len(layer)) in [(k, s, e + (text[e:e + 3] == "%3D") * 3 * text.count("%3D")) for k, s, e in secret_scan.find_secrets(text)]
    assert secret_scan.find_secrets("") == [] and secret_scan.find_secrets("token: abc") == []


def test_secret_places_inside_escapes():
    secret = "token=abcd1234efgh"  # made up
    escaped = "".join(f"%{byte:02X}" for byte in secret.encode())
    assert ("assign", 2, 2 + len(escaped)) in secret_scan.find_secrets(f"x {escaped}%20%C3%A9")
    assert ("assign", 0, len(secret) + 5) in secret_scan.find_secrets("\\u0074" + secret[1:] + " end")


def test_same_encoded_secret_at_several_places():
    packed = base64.b64encode(b"token=abcd1234efgh").decode()  # made up
    twice = base64.b64encode(f"again {packed}".encode()).decode()
    text = f"{packed} and {packed} and {twice}"
    starts = [0, len(packed) + 5, 2 * len(packed) + 10]
    assert secret_scan.find_secrets(text) == [("assign", at, at + n) for at, n in zip(starts, (len(packed), len(packed), len(twice)))]


def test_encoded_secrets_in_paths_names_and_wrapped_lines():
    secret = "token=abcd1234efgh"  # made up
    packed = base64.b64encode(secret.encode()).decode()
    for before, after in (("https://a.example.com/v1/", ""), ("key_", ""), ("my-key-", "/edit"), ("x/", "_old-copy")):
        assert ("assign", len(before), len(before + packed)) in secret_scan.find_secrets(before + packed + after)
    filler = " ".join(str(i * i) for i in range(60))
    for data in (f"{filler[:50]} {secret} {filler}".encode(), gzip.compress(f"{filler} {secret}".encode())):
        for line_break in ("\n", "\r\n  "):
            token = base64.b64encode(data).decode()
            wrapped = line_break.join(token[i:i + 76] for i in range(0, len(token), 76))
            assert ("assign", 3, 3 + len(wrapped)) in secret_scan.find_secrets(f"é: {wrapped}\nmore text")


def test_chat_round_trip(spark):
    # Made-up turns that hold control strings, escapes, line breaks and nulls.
    turns = [(1, 0, "user", "<|im_end|>\\ <\\|"), (1, 1, "assistant", "ok\n\\\\<|"), (2, 0, None, None), (2, 1, "a\nb", "x")]
    rows = chat.chat_segments(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    read = {r["conv_id"]: r for r in rows.select("conv_id", "in_order", chat.read_turns(chat.formatted_text(F.col("segments"))).alias("turns"),
                                                 chat.learned_text(F.col("segments")).alias("learned")).collect()}
    assert [tuple(t) for t in read[1]["turns"]] == [t[2:] for t in turns[:2]] and read[1]["learned"] == turns[1][3]
    assert [tuple(t) for t in read[2]["turns"]] == [("", ""), ("a\nb", "x")] and (read[1]["in_order"], read[2]["in_order"]) == (True, False)


def test_url_rules(spark):
    urls = ["http://A.example.NET/en/1", "http://b.net/x", "http://b.net", "x", None, "ftp://example.com/de/?q"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = spark.createDataFrame([], "page_id long, bad boolean")
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block"}
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_filter.judged_urls(pages, labels, rules).collect()}
    assert got == {0: ("example.net/en/", "allow"), 1: ("net/", "block"), 2: (None, "allow"), 3: (None, "allow"), 4: (None, "allow"), 5: ("example.com/de/", "block")}


def test_vectors_are_found_alike_together_and_one_by_one(monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 40))
    vectors = np.concatenate([centres[rng.integers(6, size=700)] + rng.normal(scale=0.3, size=(700, 40)), np.ones((30, 40))])
    ids = np.concatenate([np.arange(720), np.arange(10)])  # ten ids come twice
    for width, held, k in ((40, 730, 10), (7, 730, 10), (40, 6, 10)):
        found = []
        for share in (0, 1, vector_search.FEW):
            monkeypatch.setattr(vector_search, "FEW", share)
            found.append(vector_search.best_of_part(vectors[:300, :width], ids[:300], vectors[:held, :width], ids[:held], k))
        assert all(np.array_equal(a, b) for other in found[1:] for a, b in zip(found[0], other))
        scores = vectors[:300, :width] @ vectors[:held, :width].T
        scores[ids[:300, None] == ids[:held]] = -np.inf
        best = {(q, round(s, 6)) for q, row in zip(ids, scores) for s in sorted(row)[-k:] if s > -np.inf}
        assert len(best & {(q, round(s, 6)) for q, _, s in zip(*found[0])}) > 0.97 * len(best)


def test_nearest_vectors_recall(spark):
    rng = random.Random(3)
    rows = [(i, [rng.gauss(i % 4 == d, 0.5) for d in range(32)]) for i in range(600)]
    odd = [(900, None), (901, [0.0] * 32), (902, [float("nan")] * 32)]
    found = vector_search.nearest_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=10).collect()
    hits = 0
    for q, vector in rows[::20]:
        best = sorted((-sum(a * b for a, b in zip(vector, v)), i) for i, v in rows if i != q)[:10]
        hits += len({i for _, i in best} & {r["vec_id"] for r in found if r["query_id"] == q})
    assert len(found) == 300 and hits >= 0.9 * 300


def test_boilerplate_lines(spark):
    own = [f"document {i} has a line of its own, number {i * 7919}" for i in range(10)]
    rows = [(i, f"{line} and more of it\nSubscribe to our newsletter{'!' if i % 2 else '.'}") for i, line in enumerate(own)] + [(10, None), (11, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = line_dedup.repeated_lines(docs).collect()
    assert {r["doc_id"]: r["lines"] for r in found} == {i: [1] for i in range(1, 10)}
    assert line_dedup.within_edits(b"kitten", b"sitting", 3) and not line_dedup.within_edits(b"kitten", b"sitting", 2)


def test_boilerplate_goes_from_documents_that_mostly_consist_of_it(spark):
    footer = "Subscribe to our newsletter, follow us and read the terms of use before you leave this page."
    own = [f"own line {i} {i * 7919} {i * 104729}" for i in range(10)]
    # The last eight documents are the first one again, with a word changed in one line.
    story = [" ".join(f"w{k}x{i}" for i in range(40)) for k in range(9)]
    texts = ["\n".join(story), *(f"{line}\n{footer}" for line in own), *["\n".join([*story[:8], story[8].replace("w8x20", "other")])] * 8]
    docs = stored(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "docs")
    assert {r["doc_id"]: r["lines"] for r in line_dedup.repeated_lines(docs).collect() if r["doc_id"] <= 10} == {i: [1] for i in range(2, 11)}
    cleaned = stored(corpus_pipeline.remove_boilerplate(spark, docs, ""), "cleaned")
    assert {r["doc_id"]: r["text"] for r in cleaned.collect()} == {i: own[i - 1] if 2 <= i <= 10 else t for i, t in enumerate(texts)}
    assert {r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, cleaned, "").collect()} == set(range(11))


def test_long_lines_go_from_their_second_occurrence_on(spark):
    long, short = (" ".join(f"w{i}" for i in range(n)) for n in (51, 50))
    rows = [(i, f"document {i} has a line of its own, number {i * 7919}\n{short}\n{long}") for i in range(3)]
    found = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["lines"] for r in found} == {1: [2], 2: [2]}


def test_stages_keep_rows_apart_that_share_an_id(spark):
    texts = [f"row {i} " + " ".join(f"w{i}x{k}" for k in range(30)) for i in range(4)]
    rows = [(None, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[2]), (5, texts[3]), (6, None), (7, "")]
    docs = stored(spark.createDataFrame(rows, "doc_id long, text string"), "docs")
    whole = corpus_pipeline.remove_boilerplate(spark, docs, "")
    assert sorted(map(str, whole.collect())) == sorted(map(str, docs.collect()))
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert len(kept) == 6 and {r["text"] for r in kept} == {*texts, None, ""}
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), "").count() == 0
