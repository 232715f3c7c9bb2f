"""Removal of long byte strings that an earlier document contains already.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts in a
document with a smaller id.  Sorting all suffixes of a corpus would move many
times its size, so only a *cover sample* of suffixes is sorted, one bucket at a
time, and ties are resolved by ranks computed beforehand:

* The sample holds, for every string of ``LENGTH`` bytes, the position of the
  smallest hash among its ``GRAM``-byte substrings.  The choice depends on the
  string alone, so equal strings anywhere are sampled at the same offset, and
  comparing suffixes at sampled positions misses no match.  About one position
  in 14 is sampled.
* The strings sampled at one position follow each other; the hash of the text
  they cover is the position's *rank*: sampled suffixes of equal rank agree on
  all those strings at once, however long the common text runs on.
* Sampled suffixes are dealt into buckets by their first ``GRAM`` bytes and each
  bucket is sorted by suffix, rank and document.  A rank met first in a smaller
  document settles all strings of the later ones.  Only where a bucket holds
  different ranks, at the edges of common passages, are single strings compared.

Within a task, repeats of a rank are settled before the shuffle, so a passage
that fills a third of the corpus sends one row per task slice.

Edge cases: null texts count as empty; documents without id keep all their
bytes and are no source; rows that share an id never remove each other's bytes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecrec.llm import hashing as H
from vecrec.llm.storage import stored, tidied

LENGTH = 50
GRAM = 24
# Text hashed at a time; its byte positions must fit the low bits of a hash.
SLICE = 1 << 19
_POSITION_BITS = 32


def cover_sample(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH, gram: int = GRAM) -> dict[str, np.ndarray]:
    """Sampled positions of a slice: row, first and last string start, bucket (hash of the gram) and rank."""
    count = len(data) - length + 1
    if count <= 0:
        return {k: np.zeros(0, dtype=t) for k, t in (("row", np.int64), ("first", np.int64), ("last", np.int64), ("bucket", np.uint64), ("rank", np.uint64))}
    span = H.SpanHasher(H.BYTE_VALUES[data])
    at = np.arange(len(data) - gram + 1)
    grams = span(at, at + gram)
    low = np.uint64((1 << _POSITION_BITS) - 1)
    smallest = (grams & ~low) | at.astype(np.uint64)
    width, done = length - gram + 1, 1
    while done < width:  # minimum over windows of doubling width
        step = min(done, width - done)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        done += step
    sample = (smallest & low).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:count]
    whole = np.arange(count) + length <= offsets[row + 1]
    change = (sample[1:] != sample[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(whole & np.concatenate([[True], change]))
    last = np.flatnonzero(whole & np.concatenate([change | ~whole[1:], [True]]))
    sample = sample[first]
    rank = H.mix(span(first, last + length) + (sample - first).astype(np.uint64))
    return {"row": row[first], "first": first, "last": last, "bucket": grams[sample], "rank": rank}


def _starts_earlier(key: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Whether each row's key also occurs with a smaller document id."""
    order = np.lexsort((doc, key))
    new = np.ones(len(key), dtype=bool)
    new[1:] = key[order][1:] != key[order][:-1]
    earlier = np.empty(len(key), dtype=bool)
    earlier[order] = doc[order] > doc[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    return earlier


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    arrays = [pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns.values()]
    return pa.RecordBatch.from_arrays(arrays, names=list(columns))


# State of a stretch of strings: known to start in a smaller document; not known yet; to be compared string by string.
_SETTLED, _OPEN, _COMPARE = 0, 1, 2
_STRETCH = "state int, doc_id bigint, text_key bigint, place bigint"
_STRETCH_COLUMNS = [part.split()[0] for part in _STRETCH.split(", ")]
# A place holds where a stretch starts and, in its low bits, how many strings start there; never more than LENGTH.
_COUNT_BITS = 6


def _rank_suffixes(batches):
    """The cover sample of every text; repeats within a slice are settled at once."""
    for batch in batches:
        ids, keys = batch.column("doc_id").to_numpy(), batch.column("text_key").to_numpy()
        for begin, end in H.slices(batch.column("text"), SLICE):
            data, offsets = H.text_buffer(batch.column("text").slice(begin, end - begin))
            s = cover_sample(data, offsets)
            row = s["row"]
            doc = ids[begin:end][row]
            state = np.where(_starts_earlier(s["rank"], doc), _SETTLED, _OPEN).astype(np.int32)
            place = (s["first"] - offsets[row] << _COUNT_BITS) + s["last"] - s["first"] + 1
            yield _batch(state=state, doc_id=doc, text_key=keys[begin:end][row], place=place, bucket=s["bucket"] * state.astype(np.uint64), rank=s["rank"] * state.astype(np.uint64))


def _hash_strings(batches):
    """Every single string of the stretches asked for; repeats within a slice are settled at once."""
    for batch in batches:
        ids, keys = batch.column("doc_id").to_numpy(), batch.column("text_key").to_numpy()
        for begin, end in H.slices(batch.column("text"), SLICE):
            data, offsets = H.text_buffer(batch.column("text").slice(begin, end - begin))
            spans = batch.column("spans").slice(begin, end - begin)
            start, stop = (spans.flatten().field(c).to_numpy() for c in ("start", "stop"))
            count = stop - start
            row = np.repeat(np.repeat(np.arange(end - begin), spans.value_lengths().to_numpy()), count)
            at = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(start, count)
            first = at + offsets[row]
            key = H.SpanHasher(H.BYTE_VALUES[data])(first, first + LENGTH)
            doc = ids[begin:end][row]
            state = np.where(_starts_earlier(key, doc), _SETTLED, _OPEN).astype(np.int32)
            yield _batch(state=state, doc_id=doc, text_key=keys[begin:end][row], place=(at << _COUNT_BITS) + 1, bucket=key * state.astype(np.uint64), rank=np.zeros_like(at))


def _sort_buckets(batches):
    """Settle the open stretches of one partition's buckets.

    Rows are sorted by bucket, rank and document.  A rank that a smaller
    document has too is settled; what stays open in a bucket of several ranks
    and documents needs a comparison of single strings.
    """
    waiting = []
    for batch in batches:
        settled = batch.column("state").to_numpy() == _SETTLED
        if settled.any():
            yield batch.filter(pa.array(settled)).select(_STRETCH_COLUMNS)
        waiting.append(batch.filter(pa.array(~settled)))
    if not sum(map(len, waiting)):
        return
    columns = [*_STRETCH_COLUMNS[1:], "bucket", "rank"]
    rows = {c: np.concatenate([b.column(c).to_numpy() for b in waiting]) for c in columns}
    waiting.clear()
    order = np.lexsort((rows["doc_id"], rows["rank"], rows["bucket"]))
    rows = {c: v[order] for c, v in rows.items()}
    doc = rows["doc_id"]
    new_bucket = np.concatenate([[True], rows["bucket"][1:] != rows["bucket"][:-1]])
    new_rank = new_bucket | np.concatenate([[True], rows["rank"][1:] != rows["rank"][:-1]])
    settled = doc > doc[new_rank][np.cumsum(new_rank) - 1]
    edges = np.flatnonzero(new_bucket[new_rank])
    owners = doc[new_rank]
    mixed = np.minimum.reduceat(owners, edges) < np.maximum.reduceat(owners, edges)
    state = np.where(settled, _SETTLED, np.where(mixed[np.cumsum(new_bucket) - 1], _COMPARE, _OPEN)).astype(np.int32)
    out = np.flatnonzero(state != _OPEN)
    for at in range(0, len(out), 1 << 18):
        part = out[at : at + (1 << 18)]
        yield _batch(state=state[part], **{c: rows[c][part] for c in _STRETCH_COLUMNS[1:]})


def _settle(rows: DataFrame, name: str) -> DataFrame:
    """Deal stretches into buckets and sort each; settled ones only pass through and are spread evenly."""
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.when(F.col("state") == _OPEN, F.col("bucket")).otherwise(F.xxhash64("doc_id", "place"))
    return stored(rows.repartition(partitions, bucket).mapInArrow(_sort_buckets, _STRETCH), name)


def _spans_by_text(found: DataFrame) -> DataFrame:
    """One row per text with its stretches, each an interval of string starts; bounded by the text's length."""
    start = F.shiftright("place", _COUNT_BITS)
    stop = start + F.col("place").bitwiseAND((1 << _COUNT_BITS) - 1)
    return found.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct(start.alias("start"), stop.alias("stop"))).alias("spans"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Places, per ``doc_id`` and ``text_key``, whose strings start in a document with a smaller id."""
    texts = docs.where("doc_id is not null").select("doc_id", "text_key", "text")
    schema = _STRETCH + ", bucket bigint, rank bigint"
    ranked = _settle(texts.mapInArrow(_rank_suffixes, schema), "suffix-ranks")
    asked = _spans_by_text(ranked.where(F.col("state") == _COMPARE))
    strings = texts.join(asked, ["doc_id", "text_key"]).mapInArrow(_hash_strings, schema)
    single = _settle(strings, "suffix-strings")
    return ranked.unionByName(single).where(F.col("state") == _SETTLED).drop("state")


def _cut(text: bytes, start: np.ndarray, stop: np.ndarray) -> tuple[bytes, int, int]:
    """The text without the strings that start in the intervals; bytes removed; maximal removed runs."""
    edge = np.zeros(len(text) + 1, dtype=np.int64)
    np.add.at(edge, start, 1)
    np.add.at(edge, stop + LENGTH - 1, -1)
    gone = np.cumsum(edge[:-1]) > 0
    runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    return np.frombuffer(text, dtype=np.uint8)[~gone].tobytes(), int(gone.sum()), runs


@tidied
def remove_repeats(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Per document the remaining text, the SHA-256 of its bytes, and how many bytes and runs were removed.

    ``kept`` is the remaining text as a string, where a letter cut in half goes
    whole; the hash covers the remaining bytes as they are.  Columns named in ``carry`` come along in a struct ``document``.
    """
    columns = [F.col("doc_id").cast("bigint").alias("doc_id"), F.hash("text").cast("bigint").alias("text_key"), F.coalesce("text", F.lit("")).alias("text")]
    if carry:
        columns.append(F.struct(*carry).alias("document"))
    keyed = docs.select(columns)
    spans = _spans_by_text(repeated_spans(keyed))
    passed = ["doc_id", "document"] if carry else ["doc_id"]

    def cut(batches):
        for batch in batches:
            for begin, end in H.slices(batch.column("text"), SLICE):
                out = []
                for k in range(begin, end):
                    text = batch.column("text")[k].as_py().encode("utf-8")
                    found = batch.column("spans")[k].values
                    rest, removed, runs = (text, 0, 0) if found is None else _cut(text, found.field("start").to_numpy(), found.field("stop").to_numpy())
                    out.append((len(text), removed, runs, hashlib.sha256(rest).hexdigest(), rest.decode("utf-8", "ignore")))
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(begin, end - begin) for c in passed), *(pa.array(c, t) for c, t in zip(zip(*out), kinds))],
                    names=[*passed, "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
                )

    joined = keyed.join(spans, ["doc_id", "text_key"], "left").select(*passed, "text", "spans")
    schema = joined.select(*passed).schema
    for name, kind in (("n_bytes", "long"), ("n_removed", "long"), ("n_spans", "long"), ("kept_sha256", "string"), ("kept", "string")):
        schema = schema.add(name, kind)
    return joined.mapInArrow(cut, schema)
