"""Alignment of two tokenizers over the same texts.

Both tokenizers cut the same bytes.  Documents are laid end to end in batches, so a
byte's position names its document too.  An as-of merge on these positions finds, for each
token start, the other side's token that covers it; both directions together give all
overlaps.  Where tokens of both sides end at the same byte, a group ends.
"""

from __future__ import annotations

import json
import os
import re
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from ..config import broadcast_if_small, spread_if_narrow
from .storage import stored
from .token_counts import PATTERN

# Bytes of text that are aligned together; a longer text is aligned alone.
BATCH_BYTES = 1 << 20
# Chunks of text whose pieces are remembered between texts.
CACHED = 400_000
# Pairs of tokens that are sent to every executor at most; they take 32 bytes each.
PAIRS_BROADCAST = 2_000_000
LINKS_SCHEMA = "array<struct<a: int, b: int, times: int>>"
ALIGNED_SCHEMA = f"n_a long, n_b long, n_groups long, n_links long, groups string, links {LINKS_SCHEMA}"


class ByteLevel:
    """A byte-level BPE vocabulary file (JSON) as encoder; special tokens in texts are plain text."""

    # White space of this length overflows the faster encoder's pattern.
    LONG_BLANK = re.compile(r"\s{5000}")

    def __init__(self, model: bytes) -> None:
        entries = json.loads(model)
        special = {t["content"] for t in entries["added_tokens"]}
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in shown}
        letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
        vocabulary = entries["model"]["vocab"]
        self.pieces = [b""] * (1 + max(max(vocabulary.values()), *(t["id"] for t in entries["added_tokens"]), 0))
        for token, number in vocabulary.items():
            if token not in special:
                self.pieces[number] = bytes(letters[c] for c in token)
        ranks = {piece: number for number, piece in enumerate(self.pieces) if piece}
        self._fast = tiktoken.Encoding("aligned", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._plain = Tokenizer.from_buffer(model)
        self._plain.encode_special_tokens = True

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self._plain.encode(t, add_special_tokens=False).ids if len(t) > 5000 and self.LONG_BLANK.search(t)
                else self._fast.encode_ordinary(t) for t in texts]


class Pieces:
    """A SentencePiece model as encoder of texts that begin with a space, which the model itself puts there."""

    CHUNK = re.compile(" +[^ ]*")

    def __init__(self, model: bytes) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        numbers = range(len(self._model))
        shown = [self._model.id_to_piece(i) for i in numbers]
        self.pieces = [bytes([int(p[3:5], 16)]) if self._model.is_byte(i) else p.replace("▁", " ").encode()
                       for i, p in zip(numbers, shown)]
        # If no piece goes on behind a word's end, words can be encoded one by one and remembered.
        self._by_chunk = not any(re.search("[^ ] ", p.replace("▁", " ")) for p in shown)
        self._known: dict[str, list[int]] = {}

    def encode(self, texts: list[str]) -> list[list[int]]:
        if not self._by_chunk:
            return self._model.encode([t[1:] for t in texts], num_threads=1)
        known, cut = self._known, [self.CHUNK.findall(t) for t in texts]
        if len(known) > CACHED:
            known.clear()
        known[" "] = [self._model.piece_to_id("▁")]  # the model gives nothing for a text of no characters
        new = list(set(chain.from_iterable(cut)).difference(known))
        known.update(zip(new, self._model.encode([c[1:] for c in new], num_threads=1)))
        return [list(chain.from_iterable(map(known.__getitem__, chunks))) for chunks in cut]


class Side:
    """One tokenizer's tokens over all texts of a batch, in order."""

    def __init__(self, encoder: ByteLevel | Pieces, raw: list[bytes], texts: list[str]) -> None:
        self.tokens = encoder.encode(texts)
        piece = encoder.pieces.__getitem__
        self.whole = [b"".join(map(piece, ids)) == text for ids, text in zip(self.tokens, raw)]
        self._lengths = np.fromiter(map(len, encoder.pieces), np.int64, len(encoder.pieces))

    def lay_out(self, used: list[int]) -> None:
        """Positions of the tokens of the ``used`` texts, laid end to end."""
        kept = [self.tokens[i] for i in used]
        self.sizes = np.fromiter(map(len, kept), np.int64, len(kept))
        self.ids = np.fromiter(chain.from_iterable(kept), np.int64, int(self.sizes.sum()))
        self.ends = np.cumsum(self._lengths[self.ids])
        self.starts = self.ends - self._lengths[self.ids]


def _overlaps(a: Side, b: Side) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of an A and a B token whose bytes overlap."""
    left = pd.DataFrame({"at": a.starts, "a": np.arange(len(a.ids))})
    right = pd.DataFrame({"at": b.starts, "b": np.arange(len(b.ids))})
    of_a, of_b = pd.merge_asof(left, right, on="at"), pd.merge_asof(right, left, on="at")
    later = a.starts[of_b["a"].to_numpy()] != of_b["at"].to_numpy()  # equal starts are in both directions
    return (np.concatenate([of_a["a"].to_numpy(), of_b["a"].to_numpy()[later]]),
            np.concatenate([of_a["b"].to_numpy(), of_b["b"].to_numpy()[later]]))


class Aligner:
    """Aligns batches of texts; keeps both encoders and the written form of their tokens."""

    def __init__(self, model_a: bytes, model_b: bytes) -> None:
        self.a, self.b = ByteLevel(model_a), Pieces(model_b)
        # A token's number and what follows it: more of its side, or (odd places) the end of its side's part.
        self._shown = [f"{i}{end}" for i in range(len(self.a.pieces)) for end in ",|"]
        self._first_b = len(self._shown)
        self._shown += [f"{i}{end}" for i in range(len(self.b.pieces)) for end in ",;"]

    def align(self, texts: list[str]) -> list[pa.Array]:
        """The fields of ``ALIGNED_SCHEMA`` for every text."""
        spaced = [f" {t}" for t in texts]
        raw = [t.encode() for t in spaced]
        a, b = Side(self.a, raw, spaced), Side(self.b, raw, spaced)
        used = [i for i, text in enumerate(texts) if text and a.whole[i] and b.whole[i]]
        a.lay_out(used)
        b.lay_out(used)
        doc_a, doc_b = (np.repeat(used, side.sizes).astype(np.int64) for side in (a, b))
        counts = [np.bincount(doc, minlength=len(texts)) for doc in (doc_a, doc_b)]

        # A group ends where both sides end.
        last_a, last_b = np.isin(a.ends, b.ends, assume_unique=True), np.isin(b.ends, a.ends, assume_unique=True)
        counts.append(np.bincount(doc_a[last_a], minlength=len(texts)))
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        until_a, until_b = (np.r_[0, np.flatnonzero(last) + 1] for last in (last_a, last_b))
        shown = np.empty(len(a.ids) + len(b.ids), dtype=np.int64)
        shown[np.arange(len(a.ids)) + until_b[group_a]] = 2 * a.ids + last_a
        shown[np.arange(len(b.ids)) + until_a[group_b + 1]] = self._first_b + 2 * b.ids + last_b
        edges = np.r_[0, np.cumsum(counts[0] + counts[1])].tolist()
        written = list(map(self._shown.__getitem__, shown.tolist()))
        groups = ["".join(written[start:end])[:-1] for start, end in zip(edges, edges[1:])]

        at_a, at_b = _overlaps(a, b)
        counts.append(np.bincount(doc_a[at_a], minlength=len(texts)))
        width = len(self.b.pieces)
        pair = (doc_a[at_a] * len(self.a.pieces) + a.ids[at_a]) * width + b.ids[at_b]
        pair, times = np.unique(pair, return_counts=True)
        doc, pair = np.divmod(pair, len(self.a.pieces) * width)
        links = pa.StructArray.from_arrays(
            [pa.array(x.astype(np.int32)) for x in (pair // width, pair % width, times)], names=["a", "b", "times"])
        offsets = np.r_[0, np.cumsum(np.bincount(doc, minlength=len(texts)))].astype(np.int32)
        return [*(pa.array(c.astype(np.int64)) for c in counts), pa.array(groups, pa.string()),
                pa.ListArray.from_arrays(pa.array(offsets), links)]


def align(docs: DataFrame, keep: list[str | Column] | None = None, text: str = "text",
          byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """Align two tokenizers over every whole text, which both read with a space before it.

    ``byte_level`` is the path of tokenizer A (a JSON file), ``pieces`` that of tokenizer B (a
    SentencePiece model); the defaults lie in the folder that ``TOKENIZER_DIR`` names.

    Returns the ``keep`` columns (default: ``doc_id``), the numbers of tokens, groups and
    overlaps, ``groups`` as ``a1,a2|b1;a3|b2,b3`` and the different overlapping pairs with how often each
    occurs.  Texts that are NULL or empty, or whose bytes a tokenizer
    changes, have no tokens.  Repeated rows stay repeated.
    """
    folder = "" if byte_level and pieces else os.environ["TOKENIZER_DIR"]
    models = {}
    for side, path in (("a", byte_level or f"{folder}/byte_bpe_50k.json"), ("b", pieces or f"{folder}/piece_bpe_32k.model")):
        with open(path, "rb") as file:
            models[side] = file.read()
    shared = docs.sparkSession.sparkContext.broadcast(models)
    columns = [F.col(c) if isinstance(c, str) else c for c in keep or ["doc_id"]]
    rows = spread_if_narrow(docs.select(F.struct(*columns).alias("kept"), F.col(text).alias("whole")))

    def aligned(batches):
        held = shared.value  # lives as long as the Python worker, and the encoders with it
        if "aligner" not in held:
            held["aligner"] = Aligner(held["a"], held["b"])
        for batch in batches:
            sizes = np.asarray(pc.binary_length(batch.column(1)).fill_null(0), dtype=np.int64)
            part = np.cumsum(sizes) // BATCH_BYTES
            starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]).tolist() if batch.num_rows else []
            for start, end in zip(starts, [*starts[1:], batch.num_rows]):
                some = batch.slice(start, end - start)
                made = held["aligner"].align([t or "" for t in some.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([some.column(0), *made], names=["kept", *names])

    fields = T.StructType.fromDDL(ALIGNED_SCHEMA).fields
    names = [f.name for f in fields]
    return rows.mapInArrow(aligned, T.StructType([rows.schema["kept"], *fields])).select("kept.*", *names)


def usual_links(aligned: DataFrame) -> DataFrame:
    """Judge every document's overlaps by how many documents hold the same pair of tokens.

    Replaces ``links`` by ``n_best``, the overlaps whose pair is the most usual one of its A token
    (ties included), and ``count_sum``, the sum of the pairs' documents over all overlaps.  The
    alignment is stored once; only partial sums are shuffled while the table of pairs is small.
    """
    kept = [F.col(f"`{c}`") for c in aligned.columns if c != "links"]
    rows = stored(aligned.select(F.monotonically_increasing_id().alias("row"), F.struct(*kept).alias("kept"), "links"),
                  "aligned-texts")
    pairs = stored(rows.select(F.inline("links")).groupBy("a", "b").agg(F.count("*").alias("docs")), "token-pairs")
    most = pairs.groupBy("a").agg(F.max("docs").alias("most"))
    judged = pairs.join(broadcast_if_small(most), "a").select("a", "b", "docs", (F.col("docs") == F.col("most")).alias("best"))
    sums = (rows.select("row", F.inline("links")).join(broadcast_if_small(judged, max_rows=PAIRS_BROADCAST), ["a", "b"])
            .groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                F.sum(F.col("times") * F.col("docs")).alias("count_sum")))
    none = F.lit(0).cast("long")
    return rows.select("row", "kept").join(sums, "row", "left").select(
        "kept.*", F.coalesce("n_best", none).alias("n_best"), F.coalesce("count_sum", none).alias("count_sum"))
