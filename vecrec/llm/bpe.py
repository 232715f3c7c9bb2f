"""Encoding and decoding with a published word-level BPE vocabulary.

The vocabulary file (``tokenizers`` JSON format) lower-cases text, drops white
space and merges byte symbols within each word, whose last symbol carries an
end-of-word mark.  Encoding a corpus takes two passes:

1. words are counted over all documents and the most frequent ones, with their
   token ids, are compiled into one automaton (``vecrec.llm.lexicon``) that
   every worker maps into memory;
2. each text is cut into words; a word's ids come from the automaton, or for
   an unlisted word from the merge rules themselves.  The list only saves
   time: ids are the same with any list.

Null texts encode as empty ones.  Texts may name the vocabulary's special
tokens, which then get their own ids.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
import uuid
from array import array
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecrec.llm import hashing as H
from vecrec.llm.lexicon import Lexicon, compile_lexicon
from vecrec.llm.storage import stored, tidied
from vecrec.session import scratch_root

# Most frequent words compiled into the automaton; bounds its size whatever the corpus.
LEXICON_WORDS = 50_000
# Distinct words a worker remembers or counts before it starts afresh.
MEMORY_WORDS = 250_000
# Distinct parts of words whose ids a worker remembers before it starts afresh.
MEMORY_PIECES = 200_000
# Low bits of a merge rule's number that hold the merged token.
_ID_BITS = 32
_ID_MASK = (1 << _ID_BITS) - 1
_NO_MERGE = 1 << 62

_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Contractions, runs of letters, single digits, and runs of anything else.
_PIECES = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{_SPACE}\p{{L}}\p{{N}}]+")
_CHUNKS = regex.compile(rf"[^{_SPACE}]+")
# Characters that str.split() takes for white space and the vocabulary does not.
_ODD_SPACE = regex.compile(r"[\x1c-\x1f]")


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself if printable, else the next one from U+0100."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class Vocabulary:
    """Merge rules and tokens of a vocabulary file."""

    def __init__(self, spec: dict):
        model = spec["model"]
        self.ids = {**model["vocab"], **{t["content"]: t["id"] for t in spec["added_tokens"]}}
        self.tokens = {i: t for t, i in self.ids.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        symbols, end = _byte_symbols(), model["end_of_word_suffix"]
        # Token of every byte within a word, and at its end.
        self.inner = [self.ids.get(s) for s in symbols]
        self.last = [self.ids.get(s + end) for s in symbols]
        # Rank and merged token in one number, which compares faster than a pair.
        self.merges = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[self.ids[left], self.ids[right]] = rank << _ID_BITS | self.ids[left + right]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as file:
            return cls(json.load(file))

    def merge(self, piece: str) -> list[int]:
        """Token ids of one piece: the adjacent pair of lowest rank is merged until none is left."""
        spelled = piece.encode("utf-8")
        ids = list(map(self.inner.__getitem__, spelled))
        ids[-1] = self.last[spelled[-1]]
        find = self.merges.get
        pairs = [find(p, _NO_MERGE) for p in zip(ids, ids[1:])]
        while pairs:
            best = min(pairs)
            if best == _NO_MERGE:
                break
            at = pairs.index(best)
            ids[at : at + 2] = (best & _ID_MASK,)
            del pairs[at]
            if at:
                pairs[at - 1] = find((ids[at - 1], ids[at]), _NO_MERGE)
            if at < len(pairs):
                pairs[at] = find((ids[at], ids[at + 1]), _NO_MERGE)
        return ids


def normalise(text: str) -> str:
    """Composed form in lower case, letter by letter (a final sigma stays an ordinary one)."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def chunks(text: str) -> list[str]:
    """Stretches of text without white space."""
    return _CHUNKS.findall(text) if _ODD_SPACE.search(text) else text.split()


def pieces(chunk: str) -> list[str]:
    """The parts of a chunk that are merged on their own, in lower case; plain letters are one."""
    return [chunk.lower()] if chunk.isascii() and chunk.isalpha() else _PIECES.findall(normalise(chunk))


class _Memo(dict):
    """Token ids of each chunk seen, as packed 32-bit integers.

    A full memory becomes the old one, from which chunks met again are taken
    over, so frequent chunks are never worked out twice.
    """

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon | None):
        self._merge = vocabulary.merge
        self._listed = lexicon.get if lexicon else lambda piece: None
        self._old: dict[str, bytes] = {}
        self._pieces: dict[str, bytes] = {}

    def _look_up(self, piece: str) -> bytes:
        """Ids of one piece, remembered because the same word comes with and without punctuation or capitals."""
        ids = self._listed(piece)
        found = array("I", self._merge(piece) if ids is None else ids).tobytes()
        if len(self._pieces) >= MEMORY_PIECES:
            self._pieces.clear()
        self._pieces[piece] = found
        return found

    def __missing__(self, chunk: str) -> bytes:
        found = self._old.get(chunk)
        if found is None:
            found = b"".join([self._pieces.get(piece) or self._look_up(piece) for piece in pieces(chunk)])
        if len(self) >= MEMORY_WORDS:
            self._old = dict(self)
            self.clear()
        self[chunk] = found
        return found


class Encoder:
    """Encodes whole texts to packed ids and decodes them."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon | None = None):
        self._memo = _Memo(vocabulary, lexicon)
        self._tokens = vocabulary.tokens
        self._special = vocabulary.special
        self._cut = regex.compile("(" + "|".join(map(regex.escape, self._special)) + ")") if self._special else None

    def encode(self, text: str | None) -> array:
        find = self._memo.__getitem__
        ids = array("I")
        parts = self._cut.split(text or "") if self._cut and "<" in (text or "") else [text or ""]
        for part in parts:
            if part in self._special:
                ids.append(self._special[part])
            else:
                ids.frombytes(b"".join(map(find, chunks(part))))
        return ids

    def decode(self, ids: array) -> str:
        return " ".join(map(self._tokens.__getitem__, ids))


def frequent_words(docs: DataFrame, limit: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words of all documents, sorted, up to ``limit``.

    A small table of how many words are how frequent tells from which frequency
    on they are few enough; only those leave the cluster.
    """

    def count(batches):
        seen: Counter = Counter()

        def flush():
            out = pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], names=["word", "n"])
            seen.clear()
            return out

        for batch in batches:
            for text in batch.column("text"):
                seen.update(chunks(text.as_py() or ""))
                if len(seen) >= MEMORY_WORDS:
                    yield flush()
        yield flush()

    counts = docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    # Sixteen steps for each doubling of the frequency.
    counts = stored(counts.withColumn("step", F.floor(16 * F.log2("n"))), "word-counts")
    steps = counts.groupBy("step").count().orderBy(F.desc("step")).collect()
    sizes = accumulate(r["count"] for r in steps)
    least = [r.step for r, size in zip(steps, sizes) if size <= limit] or [r.step for r in steps[:1]] or [0]
    top = counts.where(F.col("step") >= least[-1]).orderBy(F.desc("n"), "word").limit(limit).collect()
    return sorted({piece for row in top for piece in pieces(row["word"])})


def share_lexicon(docs: DataFrame, vocabulary: Vocabulary, limit: int = LEXICON_WORDS) -> str:
    """Compile the corpus's frequent words and hand the file to every worker; returns its name there."""
    spark = docs.sparkSession
    data = compile_lexicon({word: vocabulary.merge(word) for word in frequent_words(docs, limit)})
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{scratch_root(spark)}/vecrec/{name}")
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(data))
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


_ENCODERS: dict[str, Encoder] = {}


@tidied
def encode_documents(docs: DataFrame, vocabulary_path: str, lexicon_words: int = LEXICON_WORDS, keep_ids: bool = True) -> DataFrame:
    """Per document ``n_tokens``, hashes of its ids and of the text decoded from them, and with ``keep_ids`` the ids.

    ``ids_sha256`` covers the ids as little-endian unsigned 32-bit integers.
    """
    vocabulary = Vocabulary.load(vocabulary_path)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    name = share_lexicon(docs, vocabulary, lexicon_words)
    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string" + ", token_ids array<int>" * keep_ids

    def encode(batches):
        if name not in _ENCODERS:
            _ENCODERS.clear()
            _ENCODERS[name] = Encoder(shared.value, Lexicon(SparkFiles.get(name)))
        encoder = _ENCODERS[name]
        for batch in batches:
            for row, end in H.slices(batch.column("text")):
                counts, hashes, decoded, tokens = [], [], [], []
                for text in batch.column("text").slice(row, end - row):
                    ids = encoder.encode(text.as_py())
                    counts.append(len(ids))
                    hashes.append(hashlib.sha256(ids.tobytes()).hexdigest())
                    decoded.append(hashlib.sha256(encoder.decode(ids).encode("utf-8")).hexdigest())
                    if keep_ids:
                        tokens.append(ids)
                columns = [batch.column("doc_id").slice(row, end - row), pa.array(counts, pa.int64()), pa.array(hashes, pa.string()), pa.array(decoded, pa.string())]
                names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
                if keep_ids:
                    flat = array("I")
                    for ids in tokens:
                        flat.extend(ids)
                    ends = pa.array([0, *_running(counts)], pa.int32())
                    columns.append(pa.ListArray.from_arrays(ends, pa.Array.from_buffers(pa.int32(), len(flat), [None, pa.py_buffer(flat.tobytes())])))
                    names.append("token_ids")
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(encode, schema)


def _running(counts: list[int]) -> list[int]:
    total, out = 0, []
    for n in counts:
        total += n
        out.append(total)
    return out
