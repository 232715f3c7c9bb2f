"""Toxicity scores of whole texts that see through disguised spelling.

Writers hide insults by look-alike characters (``1d10t``), separators
(``i.d-i o t``) and stretched letters (``idiiiot``).  Each suspicious stretch is
read as the output of a noisy channel: a lattice holds, for every character,
the letters it may stand for and the chance that it was merely put in, and
Viterbi search finds the most likely original under a letter-trigram model of
the corpus.  Ordinary words stay as they are.  Pieces of one or two letters in a
row, whatever parts them, are read as one stretch of any length.  As its word
borders may be lost, a telling beginning counts anywhere in it.

Restored texts are scored by the words and word beginnings they contain.
Beginnings catch inflected forms.  Counts over about ``PICK_ROWS`` labelled
documents pick the features that set toxic texts apart, and a logistic regression
on about ``FIT_ROWS`` of them weighs them.  Both are drawn by hash, or all where
there are fewer.  As their size is bounded, the labels go to the texts and no text moves.

Edge cases: null and empty texts score as texts without features; without
toxic labels every score is low; null labels are ignored; a document labelled
both toxic and clean is an example of both.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecrec.llm import hashing as H
from vecrec.llm.storage import drawn, stored, tidied

# Most features kept, and labelled documents that pick and weigh them; they bound the model, not the texts scored.
FEATURES = 2000
PICK_ROWS = 200_000
FIT_ROWS = 20_000
# Labelled toxic documents that must share a feature, and how much more common it must be in toxic texts.
LEAST_TOXIC = 3
LEAST_RATIO = 8.0
BEGINNINGS = (4, 5, 6)
# Words whose features a task remembers, and the longest of them; longer ones are read anew each time.
MEMORY_WORDS = 120_000
MEMORY_LETTERS = 64

# Letters that digits and signs are used for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e"}
# Log probabilities of the channel: a look-alike, a stretched letter, a sign put in, a space put in.
SWAPPED, STRETCHED, PUT_IN, SPACED = -2.0, -0.5, -1.0, -0.5

_SPELLED = re.compile(r"(?<![^\W_])(?:[^\W_]{1,2}[\s._*~-]{1,3}){2,}[^\W_]{1,2}(?![^\W_])")
_STRETCH = re.compile(r"([^\W\d_])\1\1")
_MIXED = re.compile(r"[^\W\d_][\W\d_]+[^\W\d_]|^[0-9@$!|+€]+[^\W\d_]|[^\W\d_][0-9@$!|+€]+$")
_FRONT = re.compile(r"^[^\w@$!|+€]+")

# Letter classes of the trigram model: 0 between words, 1-26 a to z, 27 any other letter or sign.
_CLASS = np.full(256, 27, dtype=np.int64)
_CLASS[H.IS_SPACE] = 0
_CLASS[97:123] = np.arange(1, 27)


def _letter_class(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else 27


def train_letters(docs: DataFrame) -> np.ndarray:
    """Log probability of each letter class after the two before it, counted over all texts."""

    def count(batches):
        total = np.zeros(28**3, dtype=np.int64)
        for batch in batches:
            for begin, end in H.slices(batch.column("text")):
                data, _ = H.text_buffer(batch.column("text").slice(begin, end - begin))
                c = np.concatenate([[0, 0], _CLASS[H.LOWER[data]], [0]])
                total += np.bincount(c[:-2] * 784 + c[1:-1] * 28 + c[2:], minlength=28**3)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], names=["cell", "n"])

    found = stored(docs.select("text").mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")), "letter-counts").toPandas()
    counts = np.zeros(28**3)
    counts[found["cell"].astype(int)] = found["n"]
    counts = counts.reshape(28, 28, 28)
    pairs = counts.sum(axis=0) + 1.0
    smooth = 20 * pairs / pairs.sum(axis=1, keepdims=True)
    return np.log((counts + smooth) / (counts + smooth).sum(axis=2, keepdims=True))


def decode(text: str, letters: np.ndarray) -> str:
    """The most likely original of a disguised stretch of text."""
    # Every path ends in its last letter and points back at the path before it.
    best: dict[tuple[int, int, str], tuple[float, tuple | None]] = {(0, 0, ""): (0.0, None)}
    for sign in text:
        new: dict[tuple[int, int, str], tuple[float, tuple | None]] = {}

        def offer(key, score, path, new=new):
            if key not in new or new[key][0] < score:
                new[key] = (score, path)

        if sign.isalpha():
            options = [(sign, 0.0)]
        else:
            options = [(letter, SWAPPED) for letter in LOOKALIKES.get(sign, "")]
        for (a, b, last), (score, path) in best.items():
            if sign.isspace():
                offer((a, b, last), score + SPACED, path)
                offer((b, 0, " "), score + letters[a, b, 0], (path, " "))
                continue
            if not sign.isalpha():
                offer((a, b, last), score + PUT_IN, path)
            elif sign == last:
                offer((a, b, last), score + STRETCHED, path)
            for letter, cost in options:
                c = _letter_class(letter)
                offer((b, c, letter), score + cost + letters[a, b, c], (path, letter))
        best = new
    path = max(((score + letters[a, b, 0], path) for (a, b, _), (score, path) in best.items()), key=lambda end: end[0])[1]
    restored = []
    while path:
        path, letter = path
        restored.append(letter)
    return "".join(reversed(restored))


class Reader:
    """Finds the features of texts, remembering those of every word seen."""

    def __init__(self, letters: np.ndarray, known: dict[str, int] | None = None):
        self._letters, self._known = letters, known
        self._memo: dict[str, tuple] = {}

    def _restore(self, chunk: str) -> str:
        core = _FRONT.sub("", chunk)
        end = len(core)
        while end and not core[end - 1].isalnum():
            end -= 1
        core = core[:end]
        return decode(core, self._letters) if _STRETCH.search(core) or _MIXED.search(core) else core

    def _look(self, chunk: str) -> tuple:
        """Features of a word, or of a spelled stretch, which a space in front marks."""
        found = set()
        for word in self._restore(chunk).split():
            found.add(f"{word} ")
            for first in range(len(word) if chunk[0] == " " else 1):
                found.update(word[first : first + k] for k in BEGINNINGS if len(word) >= first + k)
        return tuple(found if self._known is None else {self._known[f] for f in found if f in self._known})

    def features(self, text: str | None) -> set:
        text = (text or "").lower()
        chunks = set(text.split())
        chunks.update(f" {m[0]}" for m in _SPELLED.finditer(text))
        out: set = set()
        for chunk in chunks:
            found = self._memo.get(chunk)
            if found is None:
                found = self._look(chunk)
                if len(chunk) <= MEMORY_LETTERS:
                    if len(self._memo) >= MEMORY_WORDS:
                        self._memo.clear()
                    self._memo[chunk] = found
            out.update(found)
        return out


def _pick_features(labelled: DataFrame, letters: np.ndarray) -> dict[str, int]:
    """Features whose share among toxic texts stands out, the most telling first."""

    def count(batches):
        reader, seen = Reader(letters), (Counter(), Counter())

        def flush():
            keys = list(seen[0].keys() | seen[1].keys())
            out = pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), *(pa.array([s[k] for k in keys], pa.int64()) for s in seen)], names=["feature", "clean", "toxic"])
            seen[0].clear(), seen[1].clear()
            return out

        for batch in batches:
            for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
                seen[toxic].update(reader.features(text.as_py()))
                if len(seen[0]) + len(seen[1]) >= MEMORY_WORDS:
                    yield flush()
        yield flush()

    size = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    counts = labelled.select("text", "toxic").mapInArrow(count, "feature string, clean bigint, toxic bigint").groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    ratio = ((F.col("toxic") + 0.5) / (size.get(1, 0) + 1)) / ((F.col("clean") + 0.5) / (size.get(0, 0) + 1))
    telling = counts.where((F.col("toxic") >= LEAST_TOXIC) & (ratio >= LEAST_RATIO))
    top = stored(telling, "toxic-features").orderBy(F.desc(F.col("toxic") * F.log(ratio)), "feature").limit(FEATURES).collect()
    return {r.feature: k for k, r in enumerate(top)}


def _fit(rows: list[tuple[set, int]], features: int) -> np.ndarray:
    """Ridge logistic regression by gradient steps; the last weight is the constant."""
    place = [k for found, _ in rows for k in found]
    row = np.repeat(np.arange(len(rows)), [len(found) for found, _ in rows])
    place, label = np.array(place, dtype=np.int64), np.array([y for _, y in rows], dtype=float)
    weights = np.zeros(features + 1)
    weights[-1] = math.log((label.sum() + 0.5) / (len(label) - label.sum() + 0.5))
    memory = np.full(features + 1, 1e-8)
    for _ in range(300):
        score = np.bincount(row, weights[place], minlength=len(rows)) + weights[-1]
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - label
        slope = np.append(np.bincount(place, error[row], minlength=features), error.sum()) + 1e-2 * np.append(weights[:-1], 0)
        memory += slope**2
        weights -= 0.5 * slope / np.sqrt(memory)
    return weights


@tidied
def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document, learned from ``labels`` (``doc_id``, ``toxic`` 0 or 1)."""
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    letters = train_letters(texts)
    known_labels = labels.select(F.col("doc_id").cast("bigint"), F.col("toxic").cast("int")).where("toxic in (0, 1)").distinct()
    known_labels = stored(known_labels, "known-labels")
    total = known_labels.count()
    labelled = texts.join(F.broadcast(drawn(known_labels, ["doc_id"], PICK_ROWS, total)), "doc_id")
    known = _pick_features(labelled, letters)
    reader = Reader(letters, known)

    def find(batches):
        for batch in batches:
            found = [list(reader.features(text.as_py())) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32())), batch.column("toxic")], names=["found", "toxic"])

    few = texts.join(F.broadcast(drawn(known_labels, ["doc_id"], FIT_ROWS, total)), "doc_id")
    fitted = stored(few.select("text", "toxic").mapInArrow(find, "found array<int>, toxic int"), "fitted-texts")
    rows = [(set(r.found), r.toxic) for r in fitted.collect()]
    weights = _fit(rows, len(known)) if rows else np.array([-5.0])

    def score(batches):
        for batch in batches:
            found = [sum(weights[k] for k in reader.features(text.as_py())) + weights[-1] for text in batch.column("text")]
            scores = 1 / (1 + np.exp(-np.clip(np.array(found, dtype=float), -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    return texts.mapInArrow(score, "doc_id bigint, score double")
