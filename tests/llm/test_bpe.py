"""Token ids against the library that the vocabulary files are made for."""

import hashlib
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from made_documents import docs_of
from vecrec.llm.bpe import Encoder, Vocabulary, encode_documents, frequent_words
from vecrec.llm.lexicon import Lexicon, compile_lexicon
from vecrec.llm.queries import vocabulary_path


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(vocabulary_path())


def texts():
    rng = random.Random(7)
    pieces = ["the", "Water", "'LL", "it's", "<|endoftext|>", "<|", "é", "é", "İ", "ΑΣ", "ß", "12½", "漢字", "👍🏽", "\x1c", "\x00", "​", "　", "\n", "\r\n", "  ", "antidisestablishment", "#$%"]
    return ["".join(rng.choices(pieces, k=rng.randint(0, 12))) for _ in range(800)] + ["a" * 3000, None, "", "the " * 30_000]


@pytest.mark.parametrize("listed", [0, 50])
def test_ids_and_decoded_text_equal_the_library(docs_of, library, listed):
    rows = list(enumerate(texts())) + [(0, "again"), (None, "no id")]
    expected = []
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected.append((i, len(ids), hashlib.sha256(np.array(ids, dtype="<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest(), ids))
    found = [tuple(r) for r in encode_documents(docs_of(rows), vocabulary_path(), listed).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_empty_table(docs_of):
    assert encode_documents(docs_of([]), vocabulary_path()).count() == 0


def test_frequent_words_count_all_documents(docs_of):
    assert frequent_words(docs_of([(1, "b b a"), (2, "a A c"), (3, None), (4, "a a")]), 2) == ["a", "b"]


def test_lexicon_returns_listed_words_only(tmp_path):
    rng = random.Random(1)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 7))): rng.choices(range(50_000), k=rng.randint(1, 4)) for _ in range(400)}
    small, path = dict(list(words.items())[:200]), tmp_path / "words.bin"
    path.write_bytes(compile_lexicon(small))
    lexicon = Lexicon(str(path))
    assert all(lexicon.get(w) == small.get(w) for w in words) and lexicon.get("") is None
    # Words in -ing share their endings' states.
    shared = {stem + "ing": [k] for k, stem in enumerate((rng.randbytes(4).hex() for _ in range(300)))}
    assert len(compile_lexicon(shared)) < 300 * 120


def test_merging_takes_the_lowest_rank_first(library):
    vocabulary = Vocabulary.load(vocabulary_path())
    for word in ("aaaa", "ththth", "internationalisation", "é"):
        assert vocabulary.merge(word) == library.encode(word, add_special_tokens=False).ids


def test_a_word_is_merged_once_with_any_punctuation(library, monkeypatch):
    vocabulary, merged = Vocabulary.load(vocabulary_path()), []
    monkeypatch.setattr(vocabulary, "merge", lambda piece: merged.append(piece) or Vocabulary.merge(vocabulary, piece))
    text = "Zorbling zorbling, (zorbling) ZORBLING."
    assert list(Encoder(vocabulary).encode(text)) == library.encode(text, add_special_tokens=False).ids
    assert merged.count("zorbling") == 1
