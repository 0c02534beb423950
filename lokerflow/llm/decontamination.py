"""Removal of benchmark text from training documents.

The benchmark's items, as lower-case words, go into one generalised suffix
automaton: it knows every run of words that occurs in an item.  Documents are
streamed through it word by word, which gives at each word the longest run that
ends there and occurs in an item.  A run of ``window`` words or more marks what it
covers, and so does the whole of an item that is shorter than a window.

The automaton holds at most ``BLOCK_WORDS`` words.  Larger benchmarks are dealt
over several automata, and the documents pass each of them.
"""

from __future__ import annotations

import pickle
import re
from collections import defaultdict
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .storage import stored
from .text import map_texts, row_marks, whole_row

WINDOW = 10
BLOCK_WORDS = 400_000
# Letters a-z in either case, digits and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))

FOUND_SCHEMA = ("n_words long, n_hit long, longest long, spans array<struct<start: int, end: int>>, "
                "item_ids array<string>")


def normal_words(text: str) -> list[bytes]:
    """The words of a text as compared here: A-Z in lower case, UTF-8."""
    return text.encode().translate(_FOLDED).split()


def suffix_automaton(texts: list[list[int]]) -> tuple[list[dict[int, int]], list[int], list[int]]:
    """Transitions, suffix links and longest run of every state; state 0 is the empty run."""
    steps, links, longest = [{}], [-1], [0]

    def split(state: int, word: int, target: int) -> int:
        """A state for the shorter runs of ``target``, reached from ``state`` and what it links to."""
        steps.append(dict(steps[target]))
        links.append(links[target])
        longest.append(longest[state] + 1)
        copy = links[target] = len(steps) - 1
        while state >= 0 and steps[state].get(word) == target:
            steps[state][word] = copy
            state = links[state]
        return copy

    for words in texts:
        last = 0
        for word in words:
            target = steps[last].get(word)
            if target is not None:
                last = target if longest[target] == longest[last] + 1 else split(last, word, target)
                continue
            steps.append({})
            links.append(0)
            longest.append(longest[last] + 1)
            state, last = last, len(steps) - 1
            while state >= 0 and word not in steps[state]:
                steps[state][word] = last
                state = links[state]
            if state >= 0:
                target = steps[state][word]
                links[last] = target if longest[target] == longest[state] + 1 else split(state, word, target)
    return steps, links, longest


def item_index(names: list[str], texts: list[list[bytes]], window: int) -> dict:
    """The automaton of some items, and which items each matching state stands for, in built-in types."""
    words: dict[bytes, int] = {}
    coded = [[words.setdefault(w, len(words)) for w in text] for text in texts]
    steps, links, longest = suffix_automaton(coded)
    order = sorted(range(len(steps)), key=longest.__getitem__)
    by_window = [0] * len(steps)  # the state that holds the last ``window`` words
    for state in order[1:]:
        if longest[state] >= window:
            up = links[state]
            by_window[state] = by_window[up] if longest[up] >= window else state
    items = defaultdict(set)
    whole = set()
    for name, text in zip(names, coded):
        state = 0
        for at, word in enumerate(text, 1):
            state = steps[state][word]
            if at >= window:
                items[by_window[state]].add(name)
        if 0 < len(text) < window:
            items[state].add(name)
            whole.add(state)
    short = [-1] * len(steps)  # the nearest state, itself or by links, that is a whole short item
    for state in order[1:]:
        short[state] = state if state in whole else short[links[state]]
    size = len(words)
    return {"words": words, "links": links, "longest": longest, "by_window": by_window, "short": short,
            "steps": {state * size + word: to for state, step in enumerate(steps) for word, to in step.items()},
            "items": {state: sorted(found) for state, found in items.items()},
            "least": min([window, *(longest[s] for s in whole)])}


def matches(index: dict, words: list[bytes], window: int) -> tuple[bytearray, int, set[str]]:
    """For each word whether it is hit, the longest run found, and the items found."""
    steps, links, longest, short, least = (index[k] for k in ("steps", "links", "longest", "short", "least"))
    size, hit, top, states = len(index["words"]), bytearray(), 0, set()
    state = run = 0
    for at, word in enumerate(map(index["words"].get, words), 1):
        if word is None:
            state = run = 0
            continue
        to = steps.get(state * size + word)
        while to is None:  # every known word follows the empty run
            state = links[state]
            run = longest[state]
            to = steps.get(state * size + word)
        state = to
        run += 1
        if run < least:
            continue
        hit = hit or bytearray(len(words))
        if run >= window:
            top = max(top, run)
            states.add(index["by_window"][state])
            hit[at - window:at] = b"\1" * window
        part = state if run == longest[state] else links[state]
        part = short[part]
        while part >= 0:
            length = longest[part]
            top = max(top, length)
            states.add(part)
            hit[at - length:at] = b"\1" * length
            part = short[links[part]]
    return hit, top, {name for s in states for name in index["items"][s]}


def _character_spans(text: str, hit: bytearray) -> list[dict]:
    """Runs of hit words as code points, end exclusive."""
    spans, before = [], False
    for word, inside in zip(re.finditer(WORD, text), hit):
        if inside and before:
            spans[-1]["end"] = word.end()
        elif inside:
            spans.append({"start": word.start(), "end": word.end()})
        before = inside
    return spans


def _indexes(items: DataFrame, id_col: str, text: str, window: int, block_words: int) -> list:
    """Broadcast automata of at most about ``block_words`` words each."""
    step = max(block_words // 4, window)

    def cut(batches):  # long items in pieces that overlap, so that no window is lost
        for batch in batches:
            names, pieces, sizes = [], [], []
            for name, whole in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = normal_words(whole or "")
                for start in range(0, max(len(words) - window + 1, 1) if words else 0, step):
                    piece = words[start:start + step + window - 1]
                    names.append(name)
                    pieces.append(b" ".join(piece).decode())
                    sizes.append(len(piece))
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(pieces, pa.string()),
                                              pa.array(sizes, pa.int64())], names=["name", "piece", "size"])

    pieces = stored(items.select(F.col(id_col).cast("string").alias("name"), F.col(text).alias("piece"))
                    .mapInArrow(cut, "name string, piece string, size long"), "benchmark-pieces")
    total = pieces.agg(F.sum("size")).first()[0] or 0
    blocks = -(-2 * total // block_words) if total > block_words else 1

    def build(part: pd.DataFrame) -> pd.DataFrame:
        texts = [p.encode().split() for p in part["piece"]]
        return pd.DataFrame({"packed": [pickle.dumps(item_index(list(part["name"]), texts, window))]})

    block = F.pmod(F.xxhash64("name", "piece"), F.lit(blocks))
    built = stored(pieces.where(F.col("name").isNotNull()).groupBy(block.alias("block"))
                   .applyInPandas(build, "packed binary"), "benchmark-automata")
    context = items.sparkSession.sparkContext
    return [context.broadcast({"packed": bytes(row[0])}) for row in built.toLocalIterator()]


def _scan(docs: DataFrame, text: str, keep: list[Column], index, window: int) -> DataFrame:
    """Every document against one automaton (a broadcast of :func:`item_index`, or None)."""
    def scan(whole: str) -> tuple:
        words = normal_words(whole)
        if index is None:
            return len(words), 0, 0, [], []
        held = index.value  # lives as long as the Python worker, so each worker unpacks the automaton once
        if "packed" in held:
            held.update(pickle.loads(held.pop("packed")))
        hit, longest, names = matches(held, words, window)
        return len(words), sum(hit), longest, _character_spans(whole, hit), sorted(names)

    return map_texts(docs, text, keep, FOUND_SCHEMA, scan)


def _united(rows: DataFrame) -> DataFrame:
    """Overlaps found by several automata as one: words that any of them hit, and the spans these form."""
    def unite(batches):
        for batch in batches:
            made = []
            for whole, spans in zip(batch.column("whole").to_pylist(), batch.column("parts").to_pylist()):
                whole, cover = whole or "", bytearray(len(whole or "") if spans else 0)
                for span in spans or []:
                    cover[span["start"]:span["end"]] = b"\1" * (span["end"] - span["start"])
                hit = bytearray(cover[word.start()] for word in re.finditer(WORD, whole)) if spans else b""
                made.append((len(normal_words(whole)), sum(hit), _character_spans(whole, hit)))
            columns = [pa.array(c, t) for c, t in zip(zip(*made), (pa.int64(), pa.int64(), batch.schema.field("parts").type))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("kept"), *columns[:2], batch.column("longest"), columns[2], batch.column("item_ids")],
                names=["kept", "n_words", "n_hit", "longest", "spans", "item_ids"])

    fields = [rows.schema["kept"], *T.StructType.fromDDL(FOUND_SCHEMA).fields]
    return rows.mapInArrow(unite, T.StructType(fields))


def benchmark_overlaps(docs: DataFrame, items: DataFrame, keep: list[str | Column] | None = None, text: str = "text",
                       item_id: str = "item_id", item_text: str = "text", window: int = WINDOW,
                       block_words: int = BLOCK_WORDS) -> DataFrame:
    """What every document shares with the benchmark's items, one row per document.

    Returns the ``keep`` columns (default: ``doc_id``), ``n_words``, ``n_hit`` (words inside
    shared runs), ``longest`` (words of the longest run), ``spans`` (code points, end exclusive)
    and ``item_ids`` (sorted as strings).  NULL texts and texts without words share nothing;
    items without an identifier or words are left out; repeated rows stay repeated.
    """
    keep = [F.col(c) if isinstance(c, str) else c for c in keep or ["doc_id"]]
    indexes = _indexes(items, item_id, item_text, window, block_words)
    if len(indexes) < 2:
        return _scan(docs, text, keep, indexes[0] if indexes else None, window)
    marks = {m: c for m, c in row_marks(docs).items()}
    named = [c.alias(m) for m, c in marks.items()]
    scans = [_scan(docs, text, named, index, window).where("n_hit > 0").dropDuplicates([*marks]) for index in indexes]
    found = reduce(DataFrame.unionByName, scans).groupBy(*marks).agg(
        F.flatten(F.collect_list("spans")).alias("parts"), F.max("longest").alias("longest"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"))
    rows = (docs.select(F.struct(*keep).alias("kept"), F.col(text).alias("whole"), *named)
            .join(stored(found, "benchmark-overlaps"), [*marks], "left")
            .select("kept", "whole", "parts", F.coalesce("longest", F.lit(0)).cast("long").alias("longest"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))
    return _united(rows).select("kept.*", *T.StructType.fromDDL(FOUND_SCHEMA).names)


def remove_benchmark_text(docs: DataFrame, items: DataFrame, text: str = "text", max_run: int = WINDOW - 1,
                          max_coverage: float = 0.5, **options) -> DataFrame:
    """The documents without benchmark text, in the columns they came with.

    Spans in which more than ``max_run`` words in a row occur in an item are cut out.  A document
    with more than the share ``max_coverage`` of its words in such spans goes altogether.
    ``options`` are those of :func:`benchmark_overlaps`.
    """
    found = benchmark_overlaps(docs, items, [whole_row(docs).alias("row")], text, window=max_run + 1, **options)
    spans = F.col("spans")
    whole = F.col("row")[text]
    # what lies before each span, and behind the last one
    starts = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end"]))
    ends = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.char_length(whole)))
    rest = F.array_join(F.zip_with(starts, ends, lambda a, b: whole.substr(a + 1, b - a)), "")
    cut = F.when(F.size(spans) > 0, rest).otherwise(whole)
    kept = found.where(F.col("n_hit") <= F.lit(max_coverage) * F.col("n_words"))
    return kept.withColumn("row", F.col("row").withField(f"`{text}`", cut)).select("row.*")
