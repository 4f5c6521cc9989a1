"""Benchmark decontamination: find and remove test-item passages in training documents.

The normalised test items form one generalised suffix automaton over words.  A document is
streamed through it once, tracking the longest suffix that occurs in any item; wherever that
length reaches the window, the window's words are hit.  Items are handled in shards of bounded
size, so the automaton sent to the executors never grows with the benchmark.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from lodgeguard.llm.storage import free_name, small_batches

# Words of test items in one automaton; about 100 MB in each Python worker.
SHARD_WORDS = 200_000
# Words are runs of ASCII letters, digits and all non-ASCII bytes, A-Z lower-cased.
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_NORMALISED = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def normalised_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALISED).split()


class ItemAutomaton:
    """Suffix automaton of the items' words; states know which items hold their window."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = [(item, [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words]) for item, words in items]
        last = 0
        for number, (_, words) in enumerate(coded):
            for word in (*words, -2 - number):  # a mark of its own ends each item, so no match spans two
                last = self._extend(last, word)
        self.owners: dict[int, set[str]] = defaultdict(set)
        self.short: dict[int, set[tuple[int, str]]] = defaultdict(set)
        for item, words in coded:
            state, size = 0, min(window, len(words))
            for end, word in enumerate(words, 1):
                state = self.next[state][word]
                if end >= size:
                    state = self._shortened(state, size)
                    self.owners[state].add(item) if size == window else self.short[state].add((size, item))
        self.shortest = min((min(window, len(words)) for _, words in coded), default=window)

    def _extend(self, last: int, word: int) -> int:
        state = self._state(self.length[last] + 1, 0, {})
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = state
            at = self.link[at]
        if at >= 0:
            target = self.next[at][word]
            if self.length[target] != self.length[at] + 1:
                copy = self._state(self.length[at] + 1, self.link[target], dict(self.next[target]))
                while at >= 0 and self.next[at].get(word) == target:
                    self.next[at][word] = copy
                    at = self.link[at]
                self.link[target] = target = copy
            self.link[state] = target
        return state

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        return len(self.length) - 1

    def _shortened(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of ``state``."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def scan(self, words: list[bytes]) -> tuple[list[int], list[str]]:
        """Positions of the hit words, ascending, and the items whose windows occur."""
        hit, found = set(), set()
        state = matched = 0
        following, link, length, window, shortest = self.next, self.link, self.length, self.window, self.shortest
        for end, code in enumerate(map(self.vocabulary.get, words), 1):
            if code is None:
                state = matched = 0
                continue
            while state and code not in following[state]:
                state = link[state]
                matched = length[state]
            if code in following[state]:
                state = following[state][code]
                matched += 1
            if matched < shortest:
                continue
            if matched >= window:
                state, matched = self._shortened(state, window), window
                hit.update(range(end - window, end))
                found |= self.owners[state]
            if self.short:
                at = state
                while at:
                    for size, item in self.short.get(at, ()):
                        if size <= matched:
                            hit.update(range(end - size, end))
                            found.add(item)
                    at = link[at]
        return sorted(hit), sorted(found)


def _shards(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[str, list[bytes]]]]:
    shard, size = [], 0
    rows = benchmark.select(F.col(item_col).cast("string"), F.col(text_col).cast("binary")).where(F.col(text_col).isNotNull())
    for item, text in rows.toLocalIterator():
        if words := normalised_words(bytes(text)):
            shard.append((item or "", words))
            size += len(words)
        if size >= SHARD_WORDS:
            yield shard
            shard, size = [], 0
    yield shard


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", window: int = 10) -> DataFrame:
    """Where test items occur in documents: ``id_col``, n_words, hit_words and items.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter.
    ``hit_words`` lists the positions of document words inside any occurrence of a window,
    ``items`` the ids of the items with such windows.  Null or empty texts have no words.
    """
    docs = docs.select(F.col(id_col), F.col(text_col).cast("binary"))
    schema = (docs.select(id_col).schema.add("n_words", "long")
              .add("hit_words", T.ArrayType(T.IntegerType())).add("items", T.ArrayType(T.StringType())))

    def scanned(shard: list[tuple[str, list[bytes]]]) -> DataFrame:
        automaton = ItemAutomaton(shard, window)

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                words = [normalised_words(text) if text else [] for text in batch.column(1).to_pylist()]
                found = [automaton.scan(w) for w in words]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([len(w) for w in words], pa.int64()),
                     pa.array([hit for hit, _ in found], pa.list_(pa.int32())), pa.array([items for _, items in found], pa.list_(pa.string()))],
                    schema.names)
        return docs.mapInArrow(scan, schema)

    parts = [scanned(shard) for shard in _shards(benchmark, item_col, item_text_col)]
    if len(parts) == 1:
        return parts[0]
    return reduce(DataFrame.union, parts).groupBy(id_col, "n_words").agg(
        F.array_distinct(F.flatten(F.collect_list("hit_words"))).alias("hit_words"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))


def without_words(text: bytes, positions: set[int]) -> bytes:
    """``text`` without the words at ``positions`` and what separates neighbouring ones."""
    kept, start, gap_open = [], 0, False
    for number, word in enumerate(_WORD.finditer(text.lower())):
        if number in positions:
            if not gap_open:
                kept.append(text[start:word.start()])
            start, gap_open = word.end(), True
        else:
            gap_open = False
    return b"".join([*kept, text[start:]])


def decontaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                   item_text_col: str = "text", window: int = 10, max_coverage: float = 0.5) -> DataFrame:
    """``docs`` with test-item passages cut out; same columns.

    Documents that test items cover beyond ``max_coverage`` of their words are dropped, all
    others are kept; those without a hit, null and empty texts among them, are returned as they are.  Each document is read once
    per shard of the benchmark and never shuffled.  All shards scan the original text, which is
    cut after the last one, so neither the order of the items nor their number matters.
    """
    place, names = docs.columns.index(text_col), docs.columns
    marked = T.StructType([*docs.schema.fields, T.StructField(free_name(docs, "__hit_words"), T.ArrayType(T.IntegerType()))])

    def scanned(shard: list[tuple[str, list[bytes]]], first: bool, last: bool) -> Callable:
        automaton = ItemAutomaton(shard, window)

        def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                columns = batch.columns
                earlier = [()] * batch.num_rows if first else columns.pop().to_pylist()
                texts = columns[place].cast(pa.binary()).to_pylist()
                words = [normalised_words(text) if text else [] for text in texts]
                hits = [{*before, *automaton.scan(w)[0]} for before, w in zip(earlier, words)]
                if last:
                    columns[place] = pa.array([without_words(t, hit) if hit else t for t, hit in zip(texts, hits)], pa.binary()).cast(pa.string())
                    kept = [len(hit) <= max_coverage * len(w) for hit, w in zip(hits, words)]
                    yield pa.RecordBatch.from_arrays(columns, names).filter(pa.array(kept, pa.bool_()))
                else:
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(map(sorted, hits), pa.list_(pa.int32()))], marked.names)
        return apply

    out, shards = docs, _shards(benchmark, item_col, item_text_col)
    shard, first = next(shards), True
    while shard is not None:
        following = next(shards, None)
        out = out.mapInArrow(scanned(shard, first, following is None), docs.schema if following is None else marked)
        shard, first = following, False
    return out
