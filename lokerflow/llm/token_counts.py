"""Token counts that follow edits without encoding whole texts again.

A text is cut into pre-tokens, which a byte-pair tokenizer encodes one by one.
Runs of pre-tokens are the leaves of a segment tree that holds their characters
and tokens.  An edit encodes again only the leaves it touches and enough context
before them, up to the first old boundary behind the edit; the sums above are
then updated.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable

import numpy as np
import regex
import tiktoken
from pyspark.sql import DataFrame

from .text import map_texts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pre-tokens in a leaf; a pre-token looks ahead three characters at most.
LEAF = 16
CACHED = 500_000
COUNTS_SCHEMA = "n_tokens long, n_edits int, n_tokens_edited long, n_chars_encoded_again long"

Edit = tuple[int, int, str]


class Counter:
    """Tokens of pre-tokens, remembered between texts."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.encoding = tiktoken.Encoding("counts", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.split = regex.compile(PATTERN)
        self.known: dict[str, int] = {}

    def count(self, parts: list[str]) -> np.ndarray:
        known = self.known
        if len(known) > CACHED:
            known.clear()
        for part in set(parts).difference(known):
            known[part] = len(self.encoding.encode_ordinary(part))
        return np.fromiter(map(known.__getitem__, parts), np.int64, len(parts))


class TokenTree:
    """Segment tree over one text; node 1 is the root, node i has the children 2i and 2i + 1."""

    def __init__(self, text: str, counter: Counter) -> None:
        self.counter, self.encoded_again = counter, 0
        parts = counter.split.findall(text)
        counts = counter.count(parts)
        self.total = int(counts.sum())
        self._parts, self._counts = parts, counts
        self._chars: list[int] = []
        self._tokens: list[int] = []
        self._texts: list[str] = []  # of the leaves, so that an edit copies no more than it touches

    @property
    def text(self) -> str:
        """The text with all edits so far."""
        return "".join(self._texts or self._parts)

    def _build(self) -> None:
        """Sums for all nodes; only texts that are edited need them."""
        starts = np.arange(0, len(self._parts), LEAF)
        lengths = np.fromiter(map(len, self._parts), np.int64, len(self._parts))
        leaves = max(len(starts), 1)
        self._base = 1 << (leaves - 1).bit_length()
        self._texts = ["".join(self._parts[i:i + LEAF]) for i in range(0, self._base * LEAF, LEAF)]
        for name, values in (("_chars", lengths), ("_tokens", self._counts)):
            nodes = np.zeros(2 * self._base, dtype=np.int64)
            if len(starts):
                nodes[self._base:self._base + leaves] = np.add.reduceat(values, starts)
            width = self._base
            while width > 1:
                nodes[width // 2:width] = nodes[width:2 * width].reshape(-1, 2).sum(axis=1)
                width //= 2
            setattr(self, name, nodes.tolist())

    def _leaf_at(self, offset: int) -> tuple[int, int]:
        """The leaf that holds a character, and the leaf's first character."""
        node, start = 1, 0
        while node < self._base:
            node *= 2
            if offset >= start + self._chars[node] and self._chars[node + 1]:
                start += self._chars[node]
                node += 1
        return node, start

    def _set(self, leaf: int, text: str, tokens: int) -> None:
        self._texts[leaf - self._base] = text
        more_chars, more_tokens = len(text) - self._chars[leaf], tokens - self._tokens[leaf]
        while leaf and (more_chars or more_tokens):
            self._chars[leaf] += more_chars
            self._tokens[leaf] += more_tokens
            leaf //= 2

    def edit(self, start: int, end: int, new: str) -> None:
        """Replace the characters from ``start`` to before ``end``."""
        if not self._chars:
            self._build()
        shift = len(new) - (end - start)
        first, region = self._leaf_at(start)
        while first > self._base and start - region < 4:  # context before the edit
            first -= 1
            region -= self._chars[first]
        last, old_end, final = first, region + self._chars[first], 2 * self._base - 1
        while old_end < end:
            last += 1
            old_end += self._chars[last]
        ahead, synced = 1, None
        while synced is None:  # look at more leaves until an old boundary is met again
            stop = min(last + ahead, final)
            old = "".join(self._texts[first - self._base:stop + 1 - self._base])
            text = old[:start - region] + new + old[end - region:]
            bounds, at = {}, old_end - region + shift
            for leaf in range(last, stop + 1):
                at += self._chars[leaf] if leaf > last else 0
                bounds[at] = leaf
            parts, at = [], 0
            for match in self.counter.split.finditer(text):
                parts.append(match.group())
                at = match.end()
                if at in bounds and at + 2 <= len(text):  # what follows can no longer change this match
                    synced = bounds[at]
                    break
            else:
                synced = final if stop == final else None
            ahead *= 4
        self.encoded_again += at
        counts = self.counter.count(parts)
        each = max(LEAF, -(-len(parts) // (synced - first + 1)))  # dealt out again, so that no leaf keeps growing
        for i, leaf in enumerate(range(first, synced + 1)):
            some = slice(i * each, (i + 1) * each)
            self._set(leaf, "".join(parts[some]), int(counts[some].sum()))
        self.total = self._tokens[1]


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


_COUNTERS: dict[str, Counter] = {}  # by vocabulary file


def token_counts(docs: DataFrame, edits: Callable[[str], list[Edit]], id_col: str = "doc_id", text: str = "text",
                 vocabulary: str | None = None) -> DataFrame:
    """Tokens of every whole text before and after its edits, one row per document.

    ``edits`` gives a text's replacements (start, end, new text) in rising
    order without overlap, in code points of the unedited text.  NULL texts
    count as empty.  The vocabulary file is read once, where the query starts.
    """
    path = vocabulary or default_vocabulary()
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(path))

    def count(whole: str) -> tuple:
        if path not in _COUNTERS:
            _COUNTERS[path] = Counter(ranks.value)
        tree = TokenTree(whole, _COUNTERS[path])
        before, changes = tree.total, edits(whole)
        for start, end, new in reversed(changes):  # later ones first, so offsets stay right
            tree.edit(start, end, new)
        return before, len(changes), tree.total, tree.encoded_again

    return map_texts(docs, text, [id_col], COUNTS_SCHEMA, count)
