"""Text statistics against a direct count, and the guarantee of the chosen cutoffs."""

import math
import random
import re
from collections import Counter

import numpy as np

from made_documents import docs_of
from vecrec.llm.quality import binomial_tail, choose_cutoff, judge_quality


def direct(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for i in (k, k + 1, k + 2)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_a_direct_count(spark, docs_of):
    rng = random.Random(2)
    pieces = ["a", "the", "é", "漢字", "x#", "<b>", "\n", "\n\n", " ", "\t", "\r\n", "the the the", "one two three four\n", "\x0b", " "]
    rows = [(i, " ".join(rng.choices(pieces, k=rng.randint(0, 80)))) for i in range(300)] + [(900, None), (901, ""), (902, "word " * 5000), (902, "word " * 5000)]
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, None), (5000, 1)], "doc_id bigint, quality int")
    found = judge_quality(docs_of(rows), labels).collect()
    assert len(found) == len(rows)
    texts = dict(rows)
    for r in found:
        counts = direct(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0]) and r.kept == (not r.base_failed)


def test_junk_is_rejected_and_good_text_kept(spark, docs_of):
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(2400):
        junk = i % 4 == 0
        rows.append((i, " ".join(f"w{rng.randrange(900)}" + "###" * junk for _ in range(60))))
        if i < 2000:
            labels.append((i, int(not junk)))
    found = {r.doc_id: r.kept for r in judge_quality(docs_of(rows), spark.createDataFrame(labels, "doc_id bigint, quality int")).collect()}
    assert all(found[i] == (i % 4 != 0) for i in found)


def test_empty_tables(spark, docs_of):
    assert judge_quality(docs_of([]), spark.createDataFrame([], "doc_id bigint, quality int")).count() == 0


def test_binomial_tail_is_exact():
    for k, n, p in ((0, 10, 0.1), (3, 40, 0.05), (12, 200, 0.08), (5, 5, 0.3)):
        assert math.isclose(binomial_tail(k, n, p), sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)), rel_tol=1e-9)


def test_cutoffs_stop_at_the_first_risky_one():
    good, bad = np.array([990, 0, 10, 0]), np.array([0, 0, 50, 400])
    assert choose_cutoff([3.0, 2.0, 1.0], good, bad, 0.05, 0.01) == 3.0
    assert choose_cutoff([3.0, 2.0, 1.0], np.array([20, 0, 0, 0]), bad, 0.05, 0.01) is None
