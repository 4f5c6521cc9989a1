"""Toxicity by compression distance: which of two zstandard dictionaries explains a text better.

One dictionary is trained on toxic text, one on ordinary text.  A window of text that compresses
clearly shorter with the toxic dictionary is evidence; the evidence of a document's distinct
windows adds up to its score.  Windows are words, framed by a carrier that both dictionaries
hold: without it, zstandard stores such short inputs raw and all lengths are alike.
"""

from __future__ import annotations

import math
import random
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

from lodgeguard.llm.storage import small_batches

# Labelled documents that a classifier is fitted on, at most, of each class.
SAMPLE = 2000
# Score from which a text counts as toxic.
TOXIC = 0.7
CARE = 2
_CARRIER, _END = b"<0123456789:;=?>[]{}|~^$%&*+@#>", b"ZYXWVUTSRQPO"
_LETTERS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in bytes(range(256)).lower())
_SHORTEST, _LONGEST = 5, 14
_CACHED = 200_000


def text_windows(text: bytes) -> list[bytes]:
    """The words of ``text``, lower-cased, each between spaces."""
    return [b" " + word + b" " for word in text.translate(_LETTERS).split()]


def _beginnings(texts: Iterable[list[bytes]], among: set[bytes] | None = None) -> tuple[Counter, int]:
    """How often word beginnings occur after different words, so that copies of a text count once."""
    seen, counts = set(), Counter()
    for windows in texts:
        before = b""
        for window in windows:
            pair = (before, window)
            before = window
            if pair not in seen:
                seen.add(pair)
                beginnings = (window[:k] for k in range(_SHORTEST, min(len(window), _LONGEST) + 1))
                counts.update(b for b in beginnings if among is None or b in among)
    return counts, max(len(seen), 1)


def _text_counts(texts: Iterable[list[bytes]], among: dict[bytes, int]) -> Counter:
    """In how many texts each of the given word beginnings occurs."""
    return Counter(b for text in texts for b in {w[:k] for w in text for k in range(_SHORTEST, min(len(w), _LONGEST) + 1)} if b in among)


def typical_passages(toxic: list[list[bytes]], ordinary: list[list[bytes]], ratio: float = 20.0, least: int = 6) -> list[bytes]:
    """Word beginnings at least ``ratio`` times as frequent in toxic text, most frequent last.

    The same must hold for the number of texts that have them, and they must occur in ``least``
    toxic ones: the favourite words of a few long texts are no sign of toxicity.  That number is
    fixed, so that much toxic text in one language does not crowd out the words of another.
    """
    here, n_here = _beginnings(toxic)
    here = Counter({b: n for b, n in here.items() if n >= least})
    there, n_there = _beginnings(ordinary, set(here))
    typical = {b: n for b, n in here.items() if n / n_here > ratio * (there[b] + 1) / n_there}
    bad, usual = _text_counts(toxic, typical), _text_counts(ordinary, typical)
    typical = {b: n for b, n in typical.items()
               if bad[b] >= least and bad[b] * len(ordinary) > ratio * usual[b] * len(toxic)}
    longest: dict[bytes, int] = {}
    for start in sorted(typical, key=len):
        if start[:-1] in typical:
            continue
        while following := [b for b in typical if len(b) == len(start) + 1 and b.startswith(start) and typical[b] >= 0.6 * typical[start]]:
            start = following[0]
        longest[start] = typical[start]
    return sorted(longest, key=longest.get)


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content + _CARRIER, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    parameters = zstandard.ZstdCompressionParameters(
        min_match=4, strategy=zstandard.STRATEGY_GREEDY, window_log=17, hash_log=14, chain_log=14,
        write_content_size=False, write_checksum=False, write_dict_id=False)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


@dataclass
class CompressionClassifier:
    """Two trained dictionaries and the calibrated evidence from which a text is toxic."""

    toxic: bytes
    ordinary: bytes
    threshold: float = 2.0
    _known: dict[bytes, int] = field(default_factory=dict, repr=False)
    _tools: tuple | None = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return {"toxic": self.toxic, "ordinary": self.ordinary, "threshold": self.threshold, "_known": {}, "_tools": None}

    def _gain(self, window: bytes) -> int:
        """Bytes that the toxic dictionary saves over the ordinary one."""
        if self._tools is None:
            self._tools = _compressor(self.toxic), _compressor(self.ordinary)
            self._bare = len(self._tools[0].compress(_CARRIER + _END))
        framed = _CARRIER + window + _END
        short = len(self._tools[0].compress(framed))
        # The ordinary dictionary never needs more than the bare window, which settles most words.
        if self._bare + len(window) - short < 1:
            return 0
        # Words that merely rhyme with toxic ones do not count: the beginning must compress, too.
        if len(self._tools[0].compress(_CARRIER + window[:_SHORTEST] + _END)) - self._bare >= _SHORTEST - 1:
            return 0
        return len(self._tools[1].compress(framed)) - short

    def evidence(self, text: bytes) -> int:
        total, known = 0, self._known
        for window in set(text_windows(text)):
            if len(window) > _SHORTEST:
                gain = known.get(window)
                if gain is None:
                    if len(known) >= _CACHED:
                        known.clear()
                    gain = known[window] = self._gain(window)
                if gain > 1:
                    total += gain - 1
        return total

    def score(self, text: bytes | None) -> float:
        """0 to 1; ``TOXIC`` is reached exactly at the calibrated evidence."""
        evidence = self.evidence(text) if text else 0
        score = evidence / (evidence + self.threshold * (1 - TOXIC) / TOXIC)
        # Rounding must not move a text across the threshold.
        return max(score, TOXIC) if evidence >= self.threshold else min(score, math.nextafter(TOXIC, 0))


def fit_classifier(toxic: list[bytes], ordinary: list[bytes]) -> CompressionClassifier:
    """Train both dictionaries, then set the threshold with the fewest errors on the same texts.

    An ordinary text taken for toxic counts as much as ``CARE`` toxic texts missed.
    """
    bad, good = [text_windows(t) for t in toxic], [text_windows(t) for t in ordinary]
    windows = [w for text in good for w in text]
    windows = random.Random(0).sample(windows, min(len(windows), 200_000))
    samples = [b"".join(windows[i:i + 8]) for i in range(0, len(windows), 8)]
    try:
        usual = zstandard.train_dictionary(8192, samples, k=100, d=8).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from: all of it fits
        usual = b"".join(windows)[-8192:]
    model = CompressionClassifier(b"".join(typical_passages(bad, good))[-8192:], usual)
    found = [(model.evidence(t), 1) for t in toxic] + [(model.evidence(t), 0) for t in ordinary]
    weight = {1: 1 / max(len(toxic), 1), 0: CARE / max(len(ordinary), 1)}

    def error(limit: int) -> float:
        return sum(weight[label] for evidence, label in found if (evidence >= limit) != label)
    model.threshold = float(min(range(1, 16), key=lambda limit: (error(limit), limit)))
    return model


def train_on_labels(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "toxic") -> CompressionClassifier:
    """Fit on at most ``SAMPLE`` labelled documents of each class, chosen by a hash of their id."""
    chosen = None
    for label in (1, 0):
        part = (labels.where(F.col(label_col) == label).select(F.col(id_col).alias("__id"), F.lit(label).alias("__label"))
                .orderBy(F.xxhash64("__id"), "__id").limit(SAMPLE))
        chosen = part if chosen is None else chosen.union(part)
    # At most 2 * SAMPLE ids, so the broadcast is bounded and the texts are not shuffled.
    rows = (docs.select(F.col(id_col).alias("__id"), F.col(text_col).cast("binary").alias("__text"))
            .join(F.broadcast(chosen), "__id").where(F.col("__text").isNotNull()).select("__text", "__label").collect())
    return fit_classifier([bytes(t) for t, label in rows if label], [bytes(t) for t, label in rows if not label])


def toxicity_scores(docs: DataFrame, model: CompressionClassifier, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` of every document; null and empty texts score 0."""
    docs = docs.select(F.col(id_col), F.col(text_col).cast("binary"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            scores = [model.score(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], [id_col, "score"])
    return docs.mapInArrow(score, docs.select(id_col).schema.add("score", "double"))


def without_toxic(docs: DataFrame, model: CompressionClassifier, text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that score ``TOXIC`` or more; same columns, each text scored once."""
    place = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = batch.column(place).cast(pa.binary()).to_pylist()
            yield batch.filter(pa.array([model.score(text) < TOXIC for text in texts], pa.bool_()))
    return docs.mapInArrow(keep, docs.schema)
