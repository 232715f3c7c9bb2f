"""Quality rules whose cutoffs are proven, on labelled documents, to reject few good ones.

Each document gets plain text statistics and from them a few signals for which
larger means worse.  A document that is very short or mostly repeats itself is
rejected outright.  For the others a cutoff per signal and stratum (language)
is chosen from labelled documents:

* the null hypothesis of a cutoff is that it rejects more than a share
  ``risk`` of the good documents; the exact binomial tail of the rejections
  seen among the labelled good ones is its p-value;
* cutoffs are tested from lenient to strict and testing stops at the first
  one that is not rejected, which needs no correction along the sequence; the
  level is divided by the number of signals and strata (Bonferroni), and the
  risk by the number of signals, so with probability ``1 - error`` no stratum
  loses more than ``risk`` of its good documents;
* of the certified cutoffs the one that rejects most bad documents, at
  ``COST`` bad ones to one good, is used; none is used if none pays.

Edge cases: a null text has no words and fails the base rule; a null stratum
is a stratum of its own; strata without enough labels get no cutoff; labels
for unknown documents and null labels are ignored; a document labelled both
good and bad counts as both.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecrec.llm import hashing as H
from vecrec.llm.storage import stored, tidied

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
COST = 10
# Candidate cutoffs of each signal, from lenient to strict.
CUTOFFS = {
    "symbols_per_word": [3.0, 2.0, 1.5, 1.0, 0.75, 0.5, 0.4, 0.3, 0.2, 0.15, 0.1],
    "repeated_share": [0.45, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15, 0.1],
    "repeated_lines_per_100_words": [8.0, 4.0, 2.0, 1.0, 0.5],
    "word_length": [20.0, 15.0, 12.0, 10.0, 9.0, 8.0, 7.0],
}

_SYMBOL = np.zeros(256, dtype=np.int64)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = 1
STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values)])[offsets])


def _distinct_per_row(keys: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    _, first = np.unique(keys ^ H.mix(row.astype(np.uint64)), return_index=True)
    return np.bincount(row[first], minlength=rows)


def text_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    """Word, symbol, repeated-line and repeated-word counts of every text."""
    data, offsets = H.text_buffer(texts)
    rows = len(texts)
    span = H.SpanHasher(H.BYTE_VALUES[data])
    start, stop, words = H.word_spans(data, offsets)
    inside = ~H.IS_SPACE[data]
    continuation = (data & 0xC0) == 0x80

    newline = np.zeros(256, dtype=bool)
    newline[ord("\n")] = True
    line_start, line_stop, lines = H.word_spans(data, offsets, newline)
    worded = np.searchsorted(start, line_stop) > np.searchsorted(start, line_start)
    line_row = np.repeat(np.arange(rows), np.diff(lines))[worded]
    distinct = _distinct_per_row(span(line_start[worded], line_stop[worded]), line_row, rows)

    first, row = H.window_starts(words, 3)
    window = H.SpanHasher(span(start, stop))(first, first + 3) ^ H.mix(row.astype(np.uint64))
    _, inverse, count = np.unique(window, return_inverse=True, return_counts=True)
    again = first[count[inverse] > 1]
    covered = np.zeros(len(start), dtype=np.int64)
    for k in range(3):
        covered[again + k] = 1
    return {
        "n_words": np.diff(words),
        "word_chars": _row_sums(inside & ~continuation, offsets),
        "n_symbols": _row_sums(_SYMBOL[data], offsets),
        "n_dup_lines": np.bincount(line_row, minlength=rows) - distinct,
        "n_repeat_words": _row_sums(covered, words),
    }


def document_stats(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """``doc_id``, the stratum and the text statistics of every document; null texts count as empty."""

    def measure(batches):
        for batch in batches:
            for row, end in H.slices(batch.column("text")):
                part = batch.slice(row, end - row)
                stats = text_stats(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("stratum"), *(pa.array(stats[c].astype(np.int64)) for c in STATS)],
                    names=["doc_id", "stratum", *STATS],
                )

    columns = ", ".join(f"{c} bigint" for c in STATS)
    source = docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"), "text")
    return source.mapInArrow(measure, f"doc_id bigint, stratum string, {columns}")


def base_failed() -> F.Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def signal(name: str) -> F.Column:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / words,
        "repeated_share": F.col("n_repeat_words") / words,
        "repeated_lines_per_100_words": 100 * F.col("n_dup_lines") / words,
        "word_length": F.col("word_chars") / words,
    }[name]


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for a binomial X with n trials of probability p, summed exactly."""
    if k >= n:
        return 1.0
    i = np.arange(k)
    logs = np.concatenate([[0.0], np.cumsum(np.log((n - i) / (i + 1.0)) + np.log(p) - np.log1p(-p))]) + n * np.log1p(-p)
    return float(min(1.0, np.exp(logs).sum()))


def choose_cutoff(cutoffs: list[float], good: np.ndarray, bad: np.ndarray, risk: float, level: float) -> float | None:
    """The certified cutoff that pays most; ``good[j]`` documents exceed exactly the first j cutoffs read from strict to lenient.

    Cutoffs are in order from lenient to strict; index 0 of the counts holds
    documents above none of them.
    """
    total, best, chosen = int(good.sum()), 0, None
    for j, cutoff in enumerate(cutoffs):
        lost = int(good[len(cutoffs) - j :].sum())
        if not total or binomial_tail(lost, total, risk) > level:
            break
        gain = int(bad[len(cutoffs) - j :].sum()) - COST * lost
        if gain > best:
            best, chosen = gain, cutoff
    return chosen


def fit_cutoffs(stats: DataFrame, labels: DataFrame, risk: float = 0.05, error: float = 0.05) -> DataFrame:
    """One row per stratum with the chosen cutoff of each signal (null: none).

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad).  Only counts
    per stratum, signal and cutoff leave the aggregation.
    """
    judged = labels.select(F.col("doc_id").cast("bigint"), F.col("quality").alias("good")).where(F.col("good").isin(0, 1)).distinct()
    labelled = stats.where(~base_failed()).join(judged, "doc_id")
    levels = [
        F.struct(F.lit(name).alias("signal"), sum((signal(name) > c).cast("int") for c in cutoffs).alias("level"))
        for name, cutoffs in CUTOFFS.items()
    ]
    counts = stored(
        labelled.select("stratum", "good", F.explode(F.array(*levels)).alias("s"))
        .groupBy("stratum", "good", "s.signal", "s.level")
        .agg(F.count(F.lit(1)).alias("n")),
        "quality-counts",
    )
    signals = len(CUTOFFS)
    level = error / (signals * max(1, counts.agg(F.countDistinct("stratum")).first()[0]))

    def choose(pdf: pd.DataFrame) -> pd.DataFrame:
        row = {"stratum": pdf["stratum"].iloc[0]}
        for name, cutoffs in CUTOFFS.items():
            seen = pdf[pdf["signal"] == name]
            tally = np.zeros((2, len(cutoffs) + 1), dtype=np.int64)
            np.add.at(tally, (seen["good"].to_numpy(), seen["level"].to_numpy()), seen["n"].to_numpy())
            row[name] = choose_cutoff(cutoffs, tally[1], tally[0], risk / signals, level)
        return pd.DataFrame([row]).astype({name: "float64" for name in CUTOFFS})

    schema = "stratum string, " + ", ".join(f"{name} double" for name in CUTOFFS)
    return counts.groupBy("stratum").applyInPandas(choose, schema)


@tidied
def judge_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = 0.05, error: float = 0.05) -> DataFrame:
    """Per document its statistics, ``base_failed`` and ``kept``: it passes the base rule and every cutoff of its stratum."""
    stats = stored(document_stats(docs, stratum), "quality-stats")
    cutoffs = fit_cutoffs(stats, labels, risk, error)
    passes = F.lit(True)
    for name in CUTOFFS:
        passes &= F.coalesce(signal(name) <= F.col(name), F.lit(True))
    return (
        stats.join(cutoffs, "stratum", "left")
        .withColumn("base_failed", base_failed())
        .select("doc_id", *STATS, "base_failed", (~F.col("base_failed") & passes).alias("kept"))
    )
