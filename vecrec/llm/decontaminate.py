"""Search for benchmark items quoted in documents, allowing for edits.

Items and texts are sequences of words (runs of letters and digits, lower
case).  A document holds an item when some stretch of it is within
``floor(EDITS * words)`` word insertions, deletions and replacements of the
item.  Three steps find all of them or nearly so:

1. *Where to look.*  Every edit breaks at most three of an item's three-word
   runs, so a quotation keeps a known number of them.  Stretches of a document
   with fewer runs of any item are passed over; this loses nothing.
2. *Which item.*  Each window that starts in the rest, and each item, takes a
   random walk that copies the current word at each step and moves on or stays
   by a random bit of that word.  After an edit two walks soon fall into step
   again, so edit distance becomes Hamming distance between the copies.  A few
   sampled steps form a hash key; items and windows with an equal key are
   candidates.  The draw is repeated until a pair whose walks agree on
   ``AGREEMENT`` of the steps is met with probability ``RECALL``.  The same is
   done backwards from the ends, for quotations edited most where they begin.
3. *Proof.*  An exact alignment of the item with the text around the window
   gives the true distance.

The benchmark is read in blocks of bounded size, each sent to all tasks, so it
may be of any length.  Edge cases: null texts and texts without words hold
nothing; items without words are in nothing; items shorter than five words
must be quoted word for word; repeated items are all reported.
"""

from __future__ import annotations

import math
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecrec.llm import hashing as H
from vecrec.llm.storage import tidied

EDITS = 0.2
RECALL = 0.99
AGREEMENT = 0.6
SAMPLED_STEPS = 3
ITEMS_PER_BLOCK = 20_000

# Everything but ASCII letters and digits and the bytes of other letters parts words.
_PARTS = np.ones(256, dtype=bool)
_PARTS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
_RUN = 3


def repetitions(recall: float = RECALL, agreement: float = AGREEMENT, steps: int = SAMPLED_STEPS) -> int:
    """Draws after which a pair that agrees on a share of its steps has met with the wanted probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - agreement**steps))


def walk(words: np.ndarray, start: np.ndarray, stop: np.ndarray, steps: int, seed: int) -> np.ndarray:
    """The words copied at each step (rows) of the random walks from ``start``; zero past ``stop``."""
    at = start.copy()
    out = np.zeros((steps, len(start)), dtype=np.uint64)
    padded = np.append(words, np.uint64(0))
    draw = H.mix(padded ^ H.mix(np.uint64([seed + 1]))[0])
    for step in range(steps):
        inside = at < stop
        here = np.where(inside, at, len(words))
        out[step] = np.where(inside, padded[here], 0)
        if step % 64 == 63:
            draw = H.mix(draw)
        at = at + ((draw[here] >> np.uint64(step % 64)) & np.uint64(1)).astype(np.int64)
    return out


def _align(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Smallest edit distance between ``item`` and any stretch of ``text``, and the end of the first such stretch."""
    place = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, dtype=np.int64)
    for word in item:
        new = row + 1
        new[1:] = np.minimum(new[1:], row[:-1] + (text != word))
        row = np.minimum.accumulate(new - place) + place
    end = int(row.argmin())
    return int(row[end]), end


class Draws:
    """Hash keys of items, each from some steps of a walk that begins where the item does."""

    def __init__(self, words: np.ndarray, start: np.ndarray, stop: np.ndarray):
        # A walk moves on at every other step, so this many steps cover the shortest item.
        steps = 2 * int((stop - start).min())
        self.draws = []
        for seed in range(repetitions()):
            picked = np.sort(np.random.default_rng(seed).choice(steps, min(SAMPLED_STEPS, steps), replace=False))
            keys = _key(walk(words, start, stop, int(picked[-1]) + 1, seed), picked)
            order = np.argsort(keys, kind="stable")
            self.draws.append((seed, picked, keys[order], order))
        self.reach = max(int(picked[-1]) + 1 for _, picked, _, _ in self.draws)

    def meet(self, words: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """(item, start) pairs whose walks have an equal key in some draw; ``start`` ascends."""
        if not len(start):
            return np.zeros((0, 2), dtype=np.int64)
        # Walks see only the words they can reach, moved together.
        stop = np.minimum(stop, start + self.reach)
        edge = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(edge, start, 1)
        np.add.at(edge, stop, -1)
        reached = np.cumsum(edge[:-1]) > 0
        moved = np.cumsum(reached) - 1
        near = words[reached]
        met = []
        for seed, picked, keys, members in self.draws:
            mine = _key(walk(near, moved[start], moved[stop - 1] + 1, int(picked[-1]) + 1, seed), picked)
            low = np.searchsorted(keys, mine)
            count = np.searchsorted(keys, mine, side="right") - low
            window = np.repeat(np.arange(len(start)), count)
            entry = np.arange(len(window)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
            met.append(np.stack([members[entry], start[window]], axis=1))
        return np.unique(np.concatenate(met), axis=0)


class Group:
    """Items of similar length, prepared for the search."""

    def __init__(self, ids: list, items: list[np.ndarray]):
        self.ids, self.items = ids, items
        self.size = size = np.array([len(item) for item in items])
        self.edits = (EDITS * size).astype(np.int64)
        self.longest = int((size + self.edits).max())
        # Runs that survive all edits; items too short to be sure of one are looked for by single words.
        sure = size - _RUN + 1 - _RUN * self.edits
        self.run = _RUN if (sure > 0).all() else 1
        self.least = int((sure if self.run == _RUN else size - self.edits).min())
        words, rows = np.concatenate(items), np.concatenate([[0], np.cumsum(size)])
        first, _ = H.window_starts(rows, self.run)
        self.runs = np.unique(H.SpanHasher(words)(first, first + self.run))
        self.marks = np.zeros(1 << 20, dtype=bool)
        self.marks[self.runs >> np.uint64(44)] = True
        # Edits that crowd at one end of an item leave the walks from its other end in step.
        back = np.concatenate([[0], np.cumsum(size[::-1])])
        self.forward = Draws(words, rows[:-1], rows[1:])
        self.backward = Draws(words[::-1], back[:-1][::-1], back[1:][::-1])

    def candidates(self, first: np.ndarray, runs: np.ndarray, words: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Sorted (item, start) pairs where a quotation may be, given all runs of the texts."""
        near = np.flatnonzero(self.marks[runs >> np.uint64(44)])
        near = near[np.isin(runs[near], self.runs)]
        if not len(near):
            return np.zeros((0, 2), dtype=np.int64)
        hits = np.zeros(len(words) + 1, dtype=np.int64)
        hits[first[near] + 1] = 1
        hits = np.cumsum(hits)
        place = np.arange(len(words) + 1)
        start = np.flatnonzero(hits[np.minimum(place[:-1] + self.longest, len(words))] - hits[:-1] >= self.least)
        stop = np.flatnonzero(hits[1:] - hits[np.maximum(place[1:] - self.longest, 0)] >= self.least) + 1
        ahead = self.forward.meet(words, start, rows[np.searchsorted(rows, start, side="right")])
        # Seen backwards, a quotation starts at its end.
        top = rows[np.searchsorted(rows, stop - 1, side="right") - 1]
        item, end = self.backward.meet(words[::-1], (len(words) - stop)[::-1], (len(words) - top)[::-1]).T
        end = len(words) - end
        top = rows[np.searchsorted(rows, end - 1, side="right") - 1]
        behind = np.stack([item, np.maximum(end - self.size[item], top)], axis=1)
        return np.unique(np.concatenate([ahead, behind]), axis=0)


class Benchmark:
    """A block of items, grouped by length."""

    def __init__(self, ids: list, texts: list):
        words, rows = H.word_hashes(pa.array(texts, pa.string()), _PARTS)
        groups: dict[int, tuple[list, list]] = {}
        for item, begin, end in zip(ids, rows[:-1], rows[1:]):
            if end > begin:
                names, items = groups.setdefault(int(end - begin).bit_length(), ([], []))
                names.append(item)
                items.append(words[begin:end])
        self.groups = [Group(*group) for group in groups.values()]

    def search(self, texts: pa.Array) -> list[tuple[int, int, int, int, int]]:
        """(row, item, distance, first word, end word) of every item found in every text, at its closest quotation."""
        words, rows = H.word_hashes(texts, _PARTS)
        span = H.SpanHasher(words)
        runs = {}
        for run in {group.run for group in self.groups}:
            first, _ = H.window_starts(rows, run)
            runs[run] = first, span(first, first + run)
        found = []
        for group in self.groups:
            found += _confirm(group, words, rows, group.candidates(*runs[group.run], words, rows))
        return found


def _confirm(group: Group, words: np.ndarray, rows: np.ndarray, met: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Align each item with the text around its windows; windows come in order, and those already covered are passed over."""
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    done: dict[int, int] = {}
    row = np.searchsorted(rows, met[:, 1], side="right") - 1
    for r, (item, at) in zip(row.tolist(), met.tolist()):
        wanted, margin = group.items[item], int(group.edits[item])
        if at + len(wanted) < done.get(item, 0):
            continue
        first, last = int(rows[r]), int(rows[r + 1])
        begin, end = max(first, at - margin), min(last, at + 2 * (len(wanted) + margin))
        done[item] = end - margin + 1 if end < last else end + len(wanted)
        distance, stop = _align(wanted, words[begin:end])
        if distance <= margin and distance < best.get((r, item), (margin + 1,))[0]:
            _, length = _align(wanted[::-1], words[begin : begin + stop][::-1])
            best[r, item] = (distance, begin + stop - length - first, begin + stop - first)
    return [(r, group.ids[item], *found) for (r, item), found in best.items()]


def _key(copies: np.ndarray, picked: np.ndarray) -> np.ndarray:
    key = np.zeros(copies.shape[1], dtype=np.uint64)
    for step in picked:
        key = H.mix(key + copies[step])
    return key


@tidied
def find_quotations(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and item it quotes: word ``distance`` and the stretch of words at the closest quotation."""
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    schema = "doc_id bigint, item_id bigint, distance int, first_word int, end_word int"
    found = texts.sparkSession.createDataFrame([], schema)
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").toLocalIterator()
    while block := list(islice(items, ITEMS_PER_BLOCK)):
        shared = texts.sparkSession.sparkContext.broadcast(Benchmark([r.item_id for r in block], [r.text for r in block]))

        def search(batches, shared=shared):
            for batch in batches:
                for begin, end in H.slices(batch.column("text")):
                    ids = batch.column("doc_id").slice(begin, end - begin).to_pylist()
                    rows = [(ids[r], *rest) for r, *rest in shared.value.search(batch.column("text").slice(begin, end - begin))]
                    if rows:
                        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=["doc_id", "item_id", "distance", "first_word", "end_word"])

        found = found.unionByName(texts.mapInArrow(search, schema))
    return found
