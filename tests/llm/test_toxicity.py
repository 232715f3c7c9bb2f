"""Restoring of disguised words, and scores of texts whose insults were not labelled in that spelling.

All texts are made up for the tests.
"""

import random
import time

import pytest

from made_documents import docs_of
from vecrec.llm.toxicity import Reader, decode, score_toxicity, train_letters

WORDS = "the of water stone river and market house green idea under silver winter garden number people bitter idiom".split()


def corpus(rng):
    rows, labels = [], []
    for i in range(900):
        text = rng.choices(WORDS, k=rng.randint(5, 80))
        toxic = i % 3 == 0
        if toxic:
            text.insert(rng.randrange(len(text)), rng.choice(["idiot", "grumpfen", "grumpfst"]))
        rows.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    return rows, labels


@pytest.fixture(scope="module")
def letters(spark):
    rows, _ = corpus(random.Random(1))
    return train_letters(spark.createDataFrame(rows, "doc_id bigint, text string"))


@pytest.mark.parametrize("disguised", ["1d10t", "i.d.i.o.t", "idiiiiiot", "i d i o t", "id!0t", "i-d-1-o-t", "i.d-i o t", "id i\tot"])
def test_disguises_are_seen_through(letters, disguised):
    assert decode(disguised, letters) == "idiot"
    assert "idiot " in Reader(letters).features(f"the {disguised.upper()}!! house")


@pytest.mark.parametrize("apart", [" ", ".", " - "])
def test_long_spelled_sentences_are_read(letters, apart):
    sentence = "the market number idiot and the winter garden under the green stone house of people"
    spelled = apart.join(sentence.replace(" ", ""))
    assert len(spelled) > 120
    assert "idiot" in Reader(letters).features(f"Water. {spelled.upper()}!")


def test_long_stretches_take_time_in_proportion(letters):
    started = time.monotonic()
    for text in ["i d 1 0 t " * 4000, "-" * 200_000 + "a", "a" * 200_000, "1" * 20_000 + "a", "a.1" * 7000]:
        Reader(letters).features(text)
    assert time.monotonic() - started < 30


def test_plain_words_stay(letters):
    assert {f for f in Reader(letters).features("Water, (green) stone.") if f.endswith(" ")} == {"water ", "green ", "stone "}


def test_scores_hold_for_new_texts(spark, docs_of):
    rows, labels = corpus(random.Random(2))
    new = {2000: ("river 1D10T garden", 1), 2001: ("grumpfung market", 1), 2002: ("i d i o t", 1), 2003: ("the water idea", 0), 2004: (None, 0), 2005: ("", 0), 2006: ("stone " * 20_000, 0)}
    labels = spark.createDataFrame([x for x in labels if x[0] % 5] + [(1, None), (9999, 1)], "doc_id bigint, toxic int")
    found = {r.doc_id: r.score for r in score_toxicity(docs_of(rows + [(i, t) for i, (t, _) in new.items()]), labels).collect()}
    assert all((found[i] >= 0.5) == bool(y) for i, (_, y) in new.items())
    assert all((found[i] >= 0.5) == (i % 3 == 0) for i, _ in rows)


def test_no_labels_and_empty_table(spark, docs_of):
    none = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert score_toxicity(docs_of([]), none).count() == 0
    assert [r.score < 0.5 for r in score_toxicity(docs_of([(1, "water"), (None, "x")]), none).collect()] == [True, True]
