"""A hidden Markov language model trained on the whole corpus.

Hidden states emit *symbols*: each of the most frequent words is one, every
rarer word belongs to one of ``CLASSES`` symbols by its ending, and the end of
a text is one.  A text's probability is the exact sum over all state sequences
(scaled forward recursion) times the probability of each rarer word within its
class, ``(c + 1) / (n + v + 1)`` for a word seen c times in a class of n words, v
distinct.  So the model's table is of fixed size while its word counts grow
with the corpus.

Jobs:

1. texts are packed into blocks with a vocabulary each;
2. word counts are summed over all blocks and sent back to the blocks that
   share a word, one row per block and word, however often it occurs;
3. Baum-Welch: every task sums expected counts over its training texts, the
   sums are added up, and the new model is sent out, ``ROUNDS`` times;
4. every text is scored.

Edge cases: null texts count as empty and consist of the end alone; without
any training text all words are unseen and scores come from the starting model.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecrec.llm import hashing as H
from vecrec.llm.storage import stored, tidied
from vecrec.operators.joins import cogroup_in_arrow

STATES = 8
FREQUENT = 2000
CLASSES = 256
ROUNDS = 4
# Text that shares one vocabulary.
BLOCK_BYTES = 7 << 20
# Tokens whose state probabilities are held at once.
BATCH_TOKENS = 300_000

_END = np.uint64(0x5EED)
_SYMBOLS = FREQUENT + CLASSES + 1
_END_SYMBOL = _SYMBOLS - 1


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, class of every token, and the number before each text."""
    data, offsets = H.text_buffer(texts)
    data = H.LOWER[data]
    start, stop, rows = H.word_spans(data, offsets)
    words = H.SpanHasher(H.BYTE_VALUES[data])(start, stop)
    last = data[stop - 1].astype(np.int64)
    ending = (data[np.maximum(stop - 2, start)].astype(np.int64) * 31 + last * 7 + np.minimum(stop - start, 12)) % CLASSES
    ending = ending.astype(np.int16)
    at = rows[1:]
    return np.insert(words, at, _END), np.insert(ending, at, 0), rows + np.arange(len(rows))


_BLOCK = "block bigint, doc_id array<bigint>, held_out array<boolean>, length array<int>, token array<int>, word array<bigint>, class array<int>, n array<int>"


def _pack(batches):
    """Blocks of texts whose tokens point into the block's vocabulary; ``n`` counts training tokens."""
    parts: list[tuple] = []
    size = number = 0

    def block():
        nonlocal number
        docs, held, length, words, classes = (np.concatenate(c) for c in zip(*parts))
        vocabulary, first, token = np.unique(words, return_index=True, return_inverse=True)
        training = np.repeat(~held, length)
        columns = [docs, held, length.astype(np.int32), token.astype(np.int32), vocabulary.view(np.int64), classes[first].astype(np.int32), np.bincount(token[training], minlength=len(vocabulary)).astype(np.int32)]
        number += 1
        name = (TaskContext.get().partitionId() << 32) + number
        return pa.RecordBatch.from_arrays([pa.array([name]), *(pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), pa.array(c)) for c in columns)], names=[c.split()[0] for c in _BLOCK.split(", ")])

    for batch in batches:
        docs = batch.column("doc_id").cast(pa.int64())
        for begin, end in H.slices(batch.column("text")):
            words, classes, rows = _tokens(batch.column("text").slice(begin, end - begin))
            ids = docs.slice(begin, end - begin).fill_null(-1).to_numpy()
            held = batch.column("held_out").slice(begin, end - begin).to_numpy(zero_copy_only=False).astype(bool)
            parts.append((ids, held, np.diff(rows), words, classes))
            size += len(words) * 6
            if size >= BLOCK_BYTES:
                yield block()
                parts.clear()
                size = 0
    if parts:
        yield block()


class Model:
    """Start, transition and emission probabilities."""

    def __init__(self, start: np.ndarray, move: np.ndarray, emit: np.ndarray):
        self.start, self.move, self.emit = start, move, emit  # emit: symbol by state

    @classmethod
    def initial(cls, symbols: np.ndarray, states: int = STATES) -> Model:
        """Symbol frequencies, tilted at random for each state; states tend to stay."""
        tilt = np.random.default_rng(0).gamma(1.0, 1.0, (len(symbols), states)) + 0.5
        emit = (symbols[:, None] + 1.0) * tilt
        move = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
        return cls(np.full(states, 1 / states), move, emit / emit.sum(axis=0))

    @classmethod
    def from_counts(cls, counts: np.ndarray, states: int = STATES) -> Model:
        """Re-estimate from expected counts, each with a little added so that nothing becomes impossible."""
        start, move, emit = np.split(counts, [states, states + states * states])
        start, move, emit = start + 0.01, move.reshape(states, states) + 0.01, emit.reshape(-1, states) + 0.01
        return cls(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def _groups(length: np.ndarray):
    """Texts of similar length, longest first, with a bounded number of tokens together."""
    order = np.argsort(-length, kind="stable")
    at = 0
    while at < len(order):
        width = max(1, BATCH_TOKENS // int(length[order[at]]))
        yield order[at : at + width]
        at += width


def forward(model: Model, symbols: np.ndarray, first: np.ndarray, length: np.ndarray, keep: bool = False):
    """Natural log probability of each sequence; with ``keep`` also the scaled forward values, scales and emissions by step.

    Sequences come longest first, so those still running are always the first ones.
    """
    running = np.searchsorted(-length, -np.arange(1, length[0] + 1), side="right")
    logs = np.zeros(len(length))
    alpha, history = None, []
    for step, active in enumerate(running):
        emission = model.emit[symbols[first[:active] + step]]
        alpha = (np.broadcast_to(model.start, emission.shape) if step == 0 else alpha[:active] @ model.move) * emission
        scale = alpha.sum(axis=1)
        alpha = alpha / scale[:, None]
        logs[:active] += np.log(scale)
        if keep:
            history.append((alpha, scale, emission))
    return logs, history


def expected_counts(model: Model, symbols: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Expected starts, moves and emissions of a group of sequences, in one flat array."""
    states = len(model.start)
    _, history = forward(model, symbols, first, length, keep=True)
    beta = np.ones((0, states), dtype=model.move.dtype)
    posteriors, places, move = [], [], np.zeros((states, states))
    for step in range(len(history) - 1, -1, -1):
        alpha, _, _ = history[step]
        now = np.ones_like(alpha)
        if len(beta):
            _, scale, emission = history[step + 1]
            ahead = emission * beta / scale[:, None]
            now[: len(ahead)] = ahead @ model.move.T
            move += alpha[: len(ahead)].T @ ahead
        beta = now
        posteriors.append(alpha * beta)
        places.append(first[: len(alpha)] + step)
    posterior, symbol = np.concatenate(posteriors), symbols[np.concatenate(places)]
    emit = np.stack([np.bincount(symbol, posterior[:, s], minlength=len(model.emit)) for s in range(states)], axis=1)
    return np.concatenate([posteriors[-1].sum(axis=0), (move * model.move).ravel(), emit.ravel()])


def _symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    length = texts.value_lengths().to_numpy()
    return texts.flatten().to_numpy(), np.cumsum(length) - length, length


def _train(coded: DataFrame, model: Model) -> Model:
    # Expected counts need no double precision; scores get it.
    single = Model(*(x.astype(np.float32) for x in (model.start, model.move, model.emit)))
    shared = coded.sparkSession.sparkContext.broadcast(single)

    def count(batches):
        total = 0
        for batch in batches:
            symbols, first, length = _symbols(batch.column("symbols"))
            for group in _groups(length):
                total = total + expected_counts(shared.value, symbols, first[group], length[group])
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["cell", "value"])

    cells = coded.where("not held_out").select("symbols").mapInArrow(count, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    shared.unpersist()
    if not len(cells):
        return model
    counts = np.zeros(STATES + STATES * STATES + _SYMBOLS * STATES)
    counts[cells["cell"]] = cells["value"]
    return Model.from_counts(counts)


_CODED = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, word_score double, symbols array<int>"


def _code_texts(docs: DataFrame) -> tuple[DataFrame, int, np.ndarray]:
    """Every text as symbols with its unigram score; also the number of training tokens and the symbols' counts."""
    blocks = stored(docs.mapInArrow(_pack, _BLOCK), "markov-blocks", rows_per_file=1)
    words = blocks.select("block", F.posexplode(F.arrays_zip("word", "class", "n")).alias("place", "w")).select("block", "place", "w.*")
    known = stored(words.groupBy("word", "class").agg(F.sum("n").alias("c"), F.count(F.lit(1)).alias("blocks")).where("c > 0"), "markov-words")
    tokens, distinct = known.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.lit(1))).first()
    end = int(_END)
    top = [r.word for r in known.where(F.col("word") != end).orderBy(F.desc("c"), "word").limit(FREQUENT).collect()]
    frequent = docs.sparkSession.createDataFrame([(w, k) for k, w in enumerate([*top, end])], "word bigint, symbol int").withColumn(
        "symbol", F.when(F.col("word") == end, _END_SYMBOL).otherwise(F.col("symbol"))
    )
    known = known.join(F.broadcast(frequent), "word", "left").withColumn("symbol", F.coalesce("symbol", FREQUENT + F.col("class")))
    totals = np.zeros((_SYMBOLS, 2))
    for r in known.groupBy("symbol").agg(F.sum("c").alias("c"), F.count(F.lit(1)).alias("v")).collect():
        totals[r.symbol] = r.c, r.v
    # A word of one block only needs no count from elsewhere, unless it is frequent.
    shared = known.where(f"blocks > 1 or symbol < {FREQUENT} or symbol = {_END_SYMBOL}").select("word", "c", "symbol")
    back = words.select("block", "place", "word").join(shared, "word").select("block", (F.col("place").cast("bigint") * _SYMBOLS + F.col("symbol")).alias("place_symbol"), "c")

    def code(block: pa.Table, known: pa.Table) -> pa.Table:
        row = {c: block.column(c)[0].values for c in block.column_names if c != "block"}
        c, symbol = row["n"].to_numpy().astype(np.int64), FREQUENT + row["class"].to_numpy()
        place, found = np.divmod(known.column("place_symbol").to_numpy(), _SYMBOLS)
        c[place], symbol[place] = known.column("c").to_numpy(), found
        own = (symbol < FREQUENT) | (symbol == _END_SYMBOL)
        base = np.log10((c + 1) / (tokens + distinct + 1))
        within = np.where(own, 0.0, np.log10((c + 1) / (totals[symbol].sum(axis=1) + 1)))
        token, length = row["token"].to_numpy(), row["length"].to_numpy()
        first = np.cumsum(length) - length
        sums = [np.add.reduceat(v[token], first) for v in ((c > 0).astype(np.int64), base, within)]
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([first, [len(token)]]).astype(np.int32)), pa.array(symbol[token].astype(np.int32)))
        return pa.table([row["doc_id"], row["held_out"], pa.array(length.astype(np.int64)), *map(pa.array, sums), lists], names=[c.split()[0] for c in _CODED.split(", ")])

    # One block at a time meets its counts, however many blocks a task has.
    coded = stored(cogroup_in_arrow(blocks.drop("word"), back, ["block"], code, _CODED), "markov-texts")
    return coded, int(tokens), totals[:, 0]


@tidied
def score_texts(docs: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Log10 probability of every text under the unigram model (``base_score``) and the trained one (``score``).

    ``docs`` holds ``doc_id``, ``text`` and ``held_out``; texts held out are scored but not learned from.
    """
    source = docs.select(F.col("doc_id").cast("bigint"), "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    coded, tokens, frequencies = _code_texts(source)
    model = Model.initial(frequencies)
    for _ in range(rounds):
        model = _train(coded, model)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            symbols, first, length = _symbols(batch.column("symbols"))
            logs = np.zeros(len(length))
            for group in _groups(length):
                logs[group] = forward(shared.value, symbols, first[group], length[group])[0]
            scores = logs / np.log(10) + batch.column("word_score").to_numpy()
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "held_out", "n_tokens", "n_known", "base_score")), pa.array(scores)], names=["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    scored = coded.mapInArrow(score, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double")
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("bigint").alias("train_tokens"), "base_score", "score")
