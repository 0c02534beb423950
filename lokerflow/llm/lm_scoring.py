"""Masked pseudo-likelihood of documents under a small bidirectional network.

Every word is predicted from the words on both of its sides; a document's score
is the sum of these conditional log-probabilities.  The network adds up one
embedding per neighbour and predicts in two steps, first a class of words and
then the word inside it, so probabilities are normalised at the cost of two short
softmaxes.

Training covers the whole corpus: every word of every document is a masked example
in one of several rounds.  Tasks train on their share with plain numpy and the
results are averaged in Spark after each round.  Words outside the vocabulary are
predicted by their ending and then spelled out, byte by byte from the end, so that
every word has a probability of its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import spread_if_narrow
from .storage import stored

# Predicted units: frequent words, then endings of all others; in classes of equal size.
WORDS, ENDINGS, CLASS = 3840, 256, 64
UNITS = WORDS + ENDINGS
# Spelling: bytes and the edge of a word, and the groups of two following bytes that they are counted by.
EDGE, SIGNS, CONTEXTS = 256, 257, 4096
PAIRS_AT = CONTEXTS * SIGNS
CELLS = PAIRS_AT + SIGNS * SIGNS
OUTSIDE = UNITS  # stands before the first and after the last word
SIDES = (-2, -1, 1, 2)
WIDTH = 32
ROUNDS = 3
RATE = 0.1
CHUNK = 1 << 13  # rows handled at once, which keeps their arrays in the cache
# Examples in one training step: few at first, then a share of those that the task has seen.
LEAST_STEP, MOST_STEP, STEP_SHARE = 512, 4096, 1 / 8
STRETCH = ROUNDS * MOST_STEP  # words that are kept together for training
SHARES = 16_384  # tasks that train at most; each sends all parameters once a round
SAFE = 80  # exponentials of smaller logits neither overflow nor vanish
# Parameters travel in pieces of this many numbers.
PIECE = 1 << 15
# Results that are added up together on the way to the average.
BRANCHES = 64
_SUM_SCHEMA = "piece int, branch long, weight double, numbers binary"
SHAPES = {"context": (len(SIDES), UNITS + 1, WIDTH), "class_out": (UNITS // CLASS, WIDTH),
          "class_bias": (UNITS // CLASS,), "word_out": (UNITS // CLASS, CLASS, WIDTH), "word_bias": (UNITS // CLASS, CLASS)}


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of a batch in a row, and the number of words of each text; NULL has none."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = lists.flatten()
    filled = pc.greater(pc.binary_length(words), 0)  # white space at either end gives empty parts
    owner = pc.list_parent_indices(lists).to_numpy(zero_copy_only=False)[filled.to_numpy(zero_copy_only=False)]
    return words.filter(filled), np.bincount(owner, minlength=len(texts))


def _word_counts(texts: DataFrame) -> DataFrame:
    """Every word and how often it occurs."""

    def count(batches):
        for batch in batches:
            found = pc.value_counts(_words(batch.column(0))[0])
            yield pa.RecordBatch.from_arrays([found.field(0), found.field(1)], names=["word", "n"])

    return stored(texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")),
                  "word-counts")


def vocabulary(texts: DataFrame, counts: DataFrame | None = None) -> list[str]:
    """The most frequent words over all texts, most frequent first.

    Words are first counted by the magnitude of their frequency, so that only
    those of the magnitudes in question are sorted.
    """
    counts = _word_counts(texts) if counts is None else counts
    above, least = 0, 1
    for bits, words in counts.groupBy(F.length(F.bin("n")).alias("bits")).count().orderBy(F.desc("bits")).collect():
        above, least = above + words, 1 << (bits - 1)
        if above >= WORDS:
            break
    best = stored(counts.where(F.col("n") >= least).orderBy(F.desc("n"), "word").limit(WORDS), "vocabulary")  # merged in a task, not here
    return [r["word"] for r in best.orderBy(F.desc("n"), "word").collect()]


def _cells(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where the spelling of each word is counted, and the number of the word for each of these cells.

    A word is spelled from its end: first its last two bytes, then every byte, and
    the edge before the first one, after the two that follow it.
    """
    words = words.cast(pa.large_binary())
    ends = np.frombuffer(words.buffers()[1], dtype=np.int64)[words.offset:words.offset + len(words) + 1]
    sizes = np.diff(ends) + 1
    last = np.cumsum(sizes) - 1
    signs = np.full(sizes.sum(), EDGE, dtype=np.int64)
    inner = np.ones(len(signs), dtype=bool)
    inner[last - sizes + 1] = False
    signs[inner] = np.frombuffer(words.buffers()[2], dtype=np.uint8)[ends[0]:ends[-1]]
    pairs = signs[1:] * SIGNS + signs[:-1]
    cells = np.zeros(len(signs), dtype=np.int64)
    cells[:-2] = _mixed(pairs[1:], CONTEXTS) * SIGNS + signs[:-2]
    cells[last - 1] = PAIRS_AT + pairs[last - 1]
    kept = np.ones(len(signs), dtype=bool)
    kept[last] = False
    return cells[kept], np.repeat(np.arange(len(sizes)), sizes)[kept]


def _mixed(pairs: np.ndarray, size: int) -> np.ndarray:
    return (pairs * 40503 >> 7) % size


def _log_shares(counts: np.ndarray) -> np.ndarray:
    """Log-probability of each cell: of a byte after those that follow it, or of two last bytes inside their unit."""
    after, pairs = counts[:PAIRS_AT].reshape(CONTEXTS, SIGNS), counts[PAIRS_AT:] + 1
    usual = after.sum(axis=0) + 1
    after = (after + SIGNS * usual / usual.sum()) / (after.sum(axis=1, keepdims=True) + SIGNS)
    units = _mixed(np.arange(len(pairs)), ENDINGS)
    pairs = pairs / np.bincount(units, weights=pairs, minlength=ENDINGS)[units]
    return np.log(np.concatenate([after.ravel(), pairs])).astype(np.float32)


def _spelling(counts: DataFrame, known) -> np.ndarray:
    """Log-probabilities of spelling, from all words outside the vocabulary."""

    def count(batches):
        total = np.zeros(CELLS)
        for batch in batches:
            rare = pc.invert(pc.is_in(batch.column(0), known.value))
            words, times = batch.column(0).filter(rare), batch.column(1).filter(rare).to_numpy(zero_copy_only=False)
            for i in range(0, len(words), CHUNK):
                cells, owner = _cells(words[i:i + CHUNK])
                np.add.at(total, cells, times[i:i + CHUNK][owner])
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["cell", "n"])

    found = counts.mapInArrow(count, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(CELLS)
    total[found["cell"].to_numpy()] = found["n"].to_numpy()
    return _log_shares(total)


def _units(words: pa.Array, known: pa.Array) -> np.ndarray:
    """Unit of each word: its place in the vocabulary, or that of its last two bytes."""
    coded = words.dictionary_encode()
    units = pc.index_in(coded.dictionary, known).fill_null(-1).to_numpy(zero_copy_only=False).copy()
    rare = np.flatnonzero(units < 0)
    for i in range(0, len(rare), CHUNK):
        cells, _ = _cells(coded.dictionary.take(pa.array(rare[i:i + CHUNK])))
        units[rare[i:i + CHUNK]] = WORDS + _mixed(cells[cells >= PAIRS_AT] - PAIRS_AT, ENDINGS)
    return units[coded.indices.to_numpy(zero_copy_only=False)]


def _log_inside(words: pa.Array, units: np.ndarray, spelling: np.ndarray) -> np.ndarray:
    """Log-probability of each word inside its unit; 0 for words of the vocabulary."""
    out, rare = np.zeros(len(units)), units >= WORDS
    coded = words.filter(pa.array(rare)).dictionary_encode()
    logs = np.zeros(len(coded.dictionary))
    for i in range(0, len(logs), CHUNK):
        cells, owner = _cells(coded.dictionary[i:i + CHUNK])
        logs[i:i + CHUNK] = np.bincount(owner, weights=spelling[cells])
    out[rare] = logs[coded.indices.to_numpy(zero_copy_only=False)]
    return out


def _padded(units: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The units with two outside marks around every text, and each unit's place there."""
    places = np.arange(len(units)) + 2 * np.repeat(np.arange(len(counts)), counts) + 2
    padded = np.full(len(units) + 2 * len(counts) + 2, OUTSIDE, dtype=np.int16)
    padded[places] = units
    return padded, places


def _examples(padded: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Columns: the neighbours in the order of ``SIDES``, then the word itself."""
    return np.stack([padded[places + side] for side in (*SIDES, 0)], axis=1)


def _raised(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray | float]:
    """Exponentials, their sum in each row, and what was taken off the logits before, only where they are large."""
    top = 0.0
    if len(logits) and not -SAFE < logits.min() <= logits.max() < SAFE:
        top = logits.max(axis=1)
        logits = logits - top[:, None]
    raised = np.exp(logits)
    return raised, raised @ np.ones(raised.shape[1], raised.dtype), top


def _errors(logits: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Each row's probabilities, less one for the right choice."""
    raised, total, _ = _raised(logits)
    raised *= (1 / total)[:, None]
    raised[np.arange(len(right)), right] -= 1
    return raised


def _log_chosen(logits: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Log-probability of each row's right choice."""
    _, total, top = _raised(logits)
    return logits[np.arange(len(right)), right] - np.log(total) - top


def _runs(group: np.ndarray) -> list[tuple[int, slice]]:
    """Each class in a sorted column, and its rows."""
    groups, first = np.unique(group, return_index=True)
    return [(g, slice(a, b)) for g, a, b in zip(groups.tolist(), first.tolist(), [*first[1:].tolist(), len(group)])]


_NO_SPELLING = _log_shares(np.zeros(CELLS))


class Network:
    """Predicts a word from its neighbours."""

    def __init__(self, values: dict[str, np.ndarray] | None = None) -> None:
        rng = np.random.default_rng(11)
        self.spelling = _NO_SPELLING
        self.values = values or {name: (rng.normal(0, 0.1, shape) if "bias" not in name else np.zeros(shape))
                                 .astype(np.float32) for name, shape in SHAPES.items()}

    def flat(self) -> np.ndarray:
        return np.concatenate([v.ravel() for v in self.values.values()])

    @classmethod
    def from_flat(cls, numbers: np.ndarray) -> Network:
        values, at = {}, 0
        for name, shape in SHAPES.items():
            size = int(np.prod(shape))
            values[name] = numbers[at:at + size].reshape(shape).astype(np.float32)
            at += size
        return cls(values)

    def _hidden(self, examples: np.ndarray) -> np.ndarray:
        context = self.values["context"]
        return np.tanh(sum(context[i].take(examples[:, i], axis=0) for i in range(len(SIDES))))

    def _class_logits(self, hidden: np.ndarray) -> np.ndarray:
        logits = hidden @ self.values["class_out"].T
        logits += self.values["class_bias"]
        return logits

    def _word_logits(self, hidden: np.ndarray, runs: list[tuple[int, slice]]) -> np.ndarray:
        """Logits of the words in each row's class."""
        logits = np.empty((len(hidden), CLASS), dtype=np.float32)
        for g, some in runs:
            np.matmul(hidden[some], self.values["word_out"][g].T, out=logits[some])
            logits[some] += self.values["word_bias"][g]
        return logits

    def log_probabilities(self, examples: np.ndarray) -> np.ndarray:
        """Natural logarithm of each word's probability given its neighbours."""
        examples = examples[order := np.argsort(examples[:, -1], kind="stable")]
        hidden, (group, inside) = self._hidden(examples), np.divmod(examples[:, -1], CLASS)
        out = np.empty(len(order), dtype=np.float64)
        out[order] = (_log_chosen(self._class_logits(hidden), group)
                      + _log_chosen(self._word_logits(hidden, _runs(group)), inside))
        return out

    def train(self, examples: np.ndarray, rate: float, sums: dict[str, np.ndarray], seen: int = 0) -> None:
        """One pass of adaptive gradient steps; ``sums`` holds the squared gradients of the ``seen`` examples so far."""
        v = self.values
        start = 0
        while start < len(examples):
            size = min(MOST_STEP, max(LEAST_STEP, int((seen + start) * STEP_SHARE)))
            part = examples[start:start + size]
            start += size
            part = part[np.argsort(part[:, -1], kind="stable")]
            hidden, (group, inside) = self._hidden(part), np.divmod(part[:, -1], CLASS)
            runs = _runs(group)
            error = _errors(self._class_logits(hidden), group)
            back = error @ v["class_out"]
            changes = [("class_out", slice(None), error.T @ hidden), ("class_bias", slice(None), error.sum(axis=0))]
            error = _errors(self._word_logits(hidden, runs), inside)
            word_out = np.empty((len(runs), CLASS, WIDTH), dtype=np.float32)
            for i, (g, some) in enumerate(runs):
                back[some] += error[some] @ v["word_out"][g]
                np.matmul(error[some].T, hidden[some], out=word_out[i])
            groups = [g for g, _ in runs]
            changes += [("word_out", groups, word_out),
                        ("word_bias", groups, np.add.reduceat(error, [some.start for _, some in runs]))]
            back *= 1 - hidden ** 2
            for i in range(len(SIDES)):
                order = np.argsort(part[:, i], kind="stable")
                units, first = np.unique(part[order, i], return_index=True)
                changes.append(("context", (i, units), np.add.reduceat(back.take(order, axis=0), first)))
            for name, at, change in changes:
                squares = change ** 2
                squares += sums[name][at]
                sums[name][at] = squares
                change *= rate
                change /= np.sqrt(squares, out=squares)
                v[name][at] -= change


def _no_sums() -> dict[str, np.ndarray]:
    return {name: np.full(shape, 1.0, dtype=np.float32) for name, shape in SHAPES.items()}


def _sequences(texts: DataFrame, known) -> DataFrame:
    """The units of all texts in packed pieces, each with two neighbours of its words on both sides."""

    def gather(batches):
        for batch in batches:
            words, counts = _words(batch.column(0))
            padded, _ = _padded(_units(words, known.value), counts)
            parts = [padded[i:i + STRETCH + 4].tobytes() for i in range(0, len(padded) - 4, STRETCH)]
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.binary())], names=["units"])

    return stored(texts.mapInArrow(gather, "units binary"), "word-units")


def _masked(packed: bytes | pa.Buffer, turn: int, turns: int) -> np.ndarray:
    """Examples of one piece for one of ``turns`` rounds; together, the rounds mask every word once."""
    units = np.frombuffer(packed, dtype=np.int16)
    return _examples(units, np.flatnonzero(units[2:-2] != OUTSIDE)[turn::turns] + 2)


def _added(part: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(x, dtype=np.float64) for x in part["numbers"])
    return pd.DataFrame({"piece": part["piece"].iloc[:1], "branch": part["branch"].iloc[:1] // BRANCHES,
                         "weight": [part["weight"].sum()], "numbers": [total.tobytes()]})


def _round(sequences: DataFrame, network: Network, rate: float, turn: int, turns: int) -> Network:
    """Train on every task's share from the same start, and average by number of examples."""
    start = sequences.sparkSession.sparkContext.broadcast(network.flat())

    def train(batches):
        own, sums, seen = Network.from_flat(start.value), _no_sums(), 0
        for batch in batches:
            for packed in batch.column(0):
                some = _masked(packed.as_buffer(), turn, turns)
                own.train(some, rate, sums, seen)
                seen += len(some)
        if seen:
            from pyspark import TaskContext
            numbers = own.flat().astype(np.float64) * seen
            pieces = [numbers[i:i + PIECE].tobytes() for i in range(0, len(numbers), PIECE)]
            yield pa.RecordBatch.from_pandas(pd.DataFrame({
                "piece": np.arange(len(pieces), dtype=np.int32), "branch": TaskContext.get().partitionId(),
                "weight": float(seen), "numbers": pieces}), preserve_index=False)

    found = sequences.coalesce(SHARES).mapInArrow(train, _SUM_SCHEMA)
    for _ in range(2):  # add up in branches first, so that no task gathers all results
        found = found.groupBy("piece", F.floor(F.col("branch") / BRANCHES)).applyInPandas(_added, _SUM_SCHEMA)
    rows = found.groupBy("piece").applyInPandas(_added, _SUM_SCHEMA).orderBy("piece").collect()
    if not rows:
        return network
    return Network.from_flat(np.concatenate([np.frombuffer(r["numbers"], np.float64) / r["weight"] for r in rows]))


def fit(texts: DataFrame, rounds: int = ROUNDS) -> tuple[list[str], Network]:
    """Vocabulary and network from one column of texts; an empty corpus leaves the network as it starts."""
    counts = _word_counts(texts)
    words = vocabulary(texts, counts)
    known = texts.sparkSession.sparkContext.broadcast(pa.array(words, pa.string()))
    sequences, network = _sequences(texts, known), Network()
    for i in range(rounds):
        network = _round(sequences, network, RATE / (1 + i), i, rounds)
    network.spelling = _spelling(counts, known)
    return words, network


def score(docs: DataFrame, words: list[str], network: Network, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``n_words``, ``log_likelihood`` and ``mean_log_likelihood``.

    Texts without words (NULL texts too) have likelihood 0 and no mean.
    """
    spark = docs.sparkSession.sparkContext
    known, numbers = spark.broadcast(pa.array(words, pa.string())), spark.broadcast(network.flat())
    spelling = spark.broadcast(network.spelling)

    def per_batch(batches):
        model = Network.from_flat(numbers.value)
        for batch in batches:
            found, counts = _words(batch.column(1))
            units = _units(found, known.value)
            padded, places = _padded(units, counts)
            owner = np.repeat(np.arange(len(counts)), counts)
            total = np.zeros(len(counts))
            total += np.bincount(owner, weights=_log_inside(found, units, spelling.value), minlength=len(counts))
            for i in range(0, len(places), CHUNK):
                scores = model.log_probabilities(_examples(padded, places[i:i + CHUNK]))
                total += np.bincount(owner[i:i + CHUNK], weights=scores, minlength=len(counts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts.astype(np.int64)), pa.array(total)],
                                             names=[id_col, "n_words", "log_likelihood"])

    rows = spread_if_narrow(docs.select(id_col, text))
    kind = dict(rows.dtypes)[id_col]
    scored = rows.mapInArrow(per_batch, f"`{id_col}` {kind}, n_words long, log_likelihood double")
    return scored.withColumn("mean_log_likelihood",
                             F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))


def pseudo_likelihood(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Train on all texts, then score every document."""
    words, network = fit(spread_if_narrow(docs.select(text)))
    return score(docs, words, network, id_col, text)
