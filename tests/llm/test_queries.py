"""The corpus queries over a small copy of the tables with odd rows, against plain Python versions."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from lodgeguard.llm import queries, url_filter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def docs(spark, folder):
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source").collect()
    return {r[0]: (r[1], r[2]) for r in rows}


def components(items, links) -> dict:
    """The smallest item reachable from each."""
    root = {i: i for i in items}

    def find(i):
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i
    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {i: find(i) for i in items}


def test_near_duplicates(spark, folder, docs):
    sets = {}
    for i, (text, _) in docs.items():
        words = WORD.findall(lower(text))
        sets[i] = {tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    links = [(a, b) for a, b in combinations(sorted(sets), 2) if sets[a] and 90 * len(sets[a]) <= 100 * len(sets[b]) and 90 * len(sets[b]) <= 100 * len(sets[a])
             and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])]
    root = components(sets, links)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in queries.near_duplicate_classes(spark, folder).collect()}
    assert found == {i: (len(own), root[i]) for i, own in sets.items()} and links


def test_benchmark_contamination(spark, folder, docs):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item, text in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect():
        words = word.findall(lower(text))
        for k in range(max(len(words) - 9, 1) if words else 0):
            windows[tuple(words[k:k + 10])].add(item)
    sizes, expected = {len(w) for w in windows}, {}
    for i, (text, _) in docs.items():
        words, hit, items = word.findall(lower(text)), set(), set()
        for k in range(len(words)):
            for size in sizes:
                if (own := tuple(words[k:k + size])) in windows and len(own) == size:
                    hit.update(range(k, k + size))
                    items |= windows[own]
        expected[i] = (len(words), len(hit), len(items), sha256(",".join(sorted(map(str, items)))), bool(hit))
    assert {r[0]: tuple(r)[1:] for r in queries.benchmark_contamination(spark, folder).collect()} == expected
    assert any(row[4] for row in expected.values())


def test_source_mix(spark, folder, docs):
    size, total = {i: len(WORD.findall(text or "")) for i, (text, _) in docs.items()}, Counter()
    for i, (_, source) in docs.items():
        total[source] += size[i]
    weight = {source: 1 + k % 3 for k, source in enumerate(sorted(total, key=lambda s: (s is None, s or "")))}
    target, left = {}, float(sum(total.values()))
    while True:  # sources whose share is above three times their size take just that
        open_weight = sum(weight[s] for s in total if s not in target)
        full = [s for s in total if s not in target and left * weight[s] / open_weight > 3 * total[s]]
        if not full:
            break
        target |= {s: 3.0 * total[s] for s in full}
        left = sum(total.values()) - sum(target.values())
    target |= {s: left * weight[s] / open_weight for s in total if s not in target}
    taken = Counter()
    rows = queries.source_mix(spark, folder).collect()
    for row in rows:
        source = docs[row["doc_id"]][1]
        assert (row["size"], row["source_size"]) == (size[row["doc_id"]], total[source]) and 0 <= row["taken"] <= 3 * row["size"]
        assert row["target"] == pytest.approx(target[source])
        taken[source] += row["taken"]
    assert len(rows) == len(docs) and all(abs(taken[s] - target[s]) <= 1 for s in total)
    assert sorted(map(tuple, queries.source_mix(spark, folder).collect())) == sorted(map(tuple, rows))


def test_secrets_in_plain_text(spark, folder, docs):
    kinds = {"assign": (re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII), 8),
             "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 16), "hex": (re.compile(r"([0-9a-f]+)"), 32)}
    expected = {}
    for i, (text, _) in docs.items():
        found = [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for order, (kind, (pattern, least)) in enumerate(kinds.items())
                 for m in pattern.finditer(text or "") if len(m[1]) >= least]
        spans = [span for *_, span in sorted(found)]
        expected[i] = (*(sum(s.startswith(kind) for s in spans) for kind in kinds), sha256(",".join(spans)), set(spans))
    for row in queries.secrets_found(spark, folder).collect():
        *counts, digest, spans = expected.pop(row["doc_id"])
        assert [row["n_assign"], row["n_access"], row["n_hex"], row["base_sha256"]] == [*counts, digest]
        assert spans <= set(row["spans"].split(","))
    assert not expected


def test_repeated_passages(spark, folder, docs):
    texts = {i: (text or "").encode() for i, (text, _) in docs.items()}
    count = Counter(hash(t[k:k + 200]) for t in texts.values() for k in range(len(t) - 199))
    expected = {}
    for i, text in texts.items():
        gone, end, spans = bytearray(len(text)), -1, 0
        for k in range(len(text) - 199):
            if count[hash(text[k:k + 200])] > 1:
                spans += k > end
                gone[max(k, end):k + 200] = b"\1" * (k + 200 - max(k, end))
                end = k + 200
        expected[i] = (len(text), sum(gone), spans, sha256(bytes(b for b, g in zip(text, gone) if not g)))
    assert {r[0]: tuple(r)[1:] for r in queries.repeated_passage_removal(spark, folder).collect()} == expected


def within_one_edit(a: bytes, b: bytes) -> bool:
    if len(a) > len(b):
        a, b = b, a
    half = len(a) // 2
    if len(b) - len(a) > 1 or (a[:half] != b[:half] and a[half:] != b[len(b) - len(a) + half:]):
        return False
    at = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def test_repeated_lines(spark, folder, docs):
    places = defaultdict(list)
    for i, (text, _) in docs.items():
        for k, line in enumerate((text or "").encode().split(b"\n")):
            if len(line) >= 20:
                places[line].append((i, k))
    by_size = defaultdict(list)
    for line in places:
        by_size[len(line)].append(line)
    links = [(a, b) for n, own in by_size.items() for pairs in (combinations(own, 2), ((a, b) for a in own for b in by_size.get(n + 1, ())))
             for a, b in pairs if within_one_edit(a, b)]
    classes, gone = defaultdict(list), defaultdict(set)
    for line, root in components(places, links).items():
        classes[root].append(line)
    for lines in classes.values():
        found = sorted(place for line in lines for place in places[line])
        if len(found) > 6 or len(found) > 1 and any(len(line.split()) > 50 for line in lines):
            for i, k in found[1:]:
                gone[i].add(k)
    expected = {}
    for i, (text, _) in docs.items():
        kept = b"\n".join(line for k, line in enumerate((text or "").encode().split(b"\n")) if k not in gone[i])
        expected[i] = (len(gone[i]), len(kept), sha256(kept))
    assert {r[0]: tuple(r)[1:] for r in queries.repeated_line_removal(spark, folder).collect()} == expected


def test_url_parts_and_listed_rules(spark, folder):
    rules, expected = queries.URL_RULES, {}
    for page, url in spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url").collect():
        _, sign, rest = (url or "").partition("://")
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = lower(host)
        fits = [r for r in rules for name, _, start in [r.partition("/")] if f".{host}".endswith(f".{name}") and path.startswith(f"/{start}")]
        rule = max(fits, key=len, default=None)
        expected[page] = (host, path, rule, rules.get(rule))
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"] if r["rule"] else None) for r in queries.url_verdicts(spark, folder).collect()}
    assert found == expected and any(row[2] for row in expected.values())


def test_mined_url_rules(spark):
    # Made-up pages: of shops, those with casino in their path are bad, and so are most of one host.
    urls = [f"http://{host}.example/{a}/{b}" for host in ("shop", "news", "spam") for a in ("casino", "garden", "sport") for b in ("win", "read", "buy", "see")] * 6
    bad = [("shop" in u and "casino" in u) or ("spam" in u and k % 4 != 0) for k, u in enumerate(urls)]
    tokens = [frozenset({"host0=example", "host1=" + u[7:11], *("path=" + w for w in u.split("/")[3:])}) for u in urls]
    rules = set()
    for own in {frozenset(c) for t in set(tokens) for n in range(1, 5) for c in combinations(sorted(t), n)}:
        labels = [b for t, b in zip(tokens, bad) if own <= t]
        if sum(labels) >= 5 and sum(labels) >= 0.6 * len(labels):
            rules.add(own)
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = spark.createDataFrame(list(enumerate(bad)), "page_id long, bad boolean")
    split = pages.select("page_id", url_filter.url_tokens(url_filter.url_host(pages.url), url_filter.url_path(pages.url)).alias("tokens"))
    mined = {frozenset(r["tokens"]) for r in url_filter.mine_bad_tokens(split.join(labels, "page_id")).collect()}
    assert mined == {r for r in rules if not any(s < r for s in rules)} and len(mined) > 1
    blocked = {r["page_id"] for r in url_filter.judged_urls(pages, labels, {"net/": "block"}).where("verdict = 'block'").collect()}
    assert blocked == {k for k, t in enumerate(tokens) if any(r <= t for r in rules)}
