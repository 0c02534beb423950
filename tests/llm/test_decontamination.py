import random
import re

import pytest

from lokerflow.llm.decontamination import benchmark_overlaps, remove_benchmark_text

ITEMS = "item_id long, text string"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def plain_overlaps(text, items, window):
    """Try every window of every item at every place of the text."""
    doc, hit, names = words(text), set(), set()
    for name, item in items:
        item = words(item)
        size = min(window, len(item))
        for i in range(len(item) - size + 1 if item else 0):
            for at in range(len(doc) - size + 1):
                if doc[at:at + size] == item[i:i + size]:
                    hit.update(range(at, at + size))
                    names.add(str(name))
    return len(doc), len(hit), sorted(names)


def found(spark, make_docs, texts, items, **options):
    rows = benchmark_overlaps(make_docs(list(enumerate(texts))), spark.createDataFrame(items, ITEMS), **options).collect()
    return {r["doc_id"]: r for r in rows}


@pytest.mark.parametrize("block_words", [400_000, 60])
def test_equals_trying_every_window(spark, make_docs, block_words):
    rng = random.Random(3)

    def text(n):  # few different words, so that runs repeat, nest and overlap
        return "".join(rng.choice(["a", "B", "c", "é1", "D"]) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))

    items = [(i, text(rng.choice([0, 1, 3, 4, 5, 6, 9, 30]))) for i in range(25)]
    items = [(i, t) for i, t in items if len(words(t)) != 1] + [(100, items[7][1]), (101, None), (102, "zz")]
    texts = [text(rng.randrange(60)) for _ in range(60)] + [None, "", "zz", "no zz here", "x" * 100_000, items[7][1]]
    got = found(spark, make_docs, texts, items, window=5, block_words=block_words)
    for i, whole in enumerate(texts):
        row = got[i]
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == plain_overlaps(whole, items, 5)
        inside = [w for s in row["spans"] for w in words(whole[s["start"]:s["end"]])]
        assert len(inside) == row["n_hit"]


def test_longest_run_and_spans(spark, make_docs):
    items = [(1, "one two three four five six seven eight nine ten eleven twelve"), (2, "Short item!")]
    text = "See: ONE two three-four five six seven eight nine ten eleven. A short  item, too"
    row = found(spark, make_docs, [text], items)[0]
    assert (row["longest"], row["n_hit"], row["item_ids"]) == (11, 13, ["1", "2"])
    assert [text[s["start"]:s["end"]] for s in row["spans"]] == [text[5:60], "short  item"]


def test_removal_cuts_spans_and_drops_covered_documents(spark, make_docs):
    item = "one two three four five six seven eight nine ten"
    docs = make_docs([(1, f"Before it. {item}, and after it comes more of the text than there was of it."),
                      (2, f"Only {item}"), (3, "Clean text"), (4, None), (5, "")])
    left = remove_benchmark_text(docs, spark.createDataFrame([(7, item)], ITEMS))
    assert left.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in left.collect()} == {
        1: "Before it. , and after it comes more of the text than there was of it.", 3: "Clean text", 4: None, 5: ""}


def test_odd_and_empty_tables(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, "the same row twice"), (None, "one"), (3, None), (4, " ".join(
        f"word{i}" for i in range(12)))], ITEMS)
    rows = benchmark_overlaps(odd_docs, items).collect()
    assert len(rows) == odd_docs.count()
    assert [r["item_ids"] for r in rows if r["doc_id"] == 9] == [["1"], ["1"]]
    assert {r["n_hit"] for r in rows if r["doc_id"] in (5, 6)} == {sum(12 for i in range(0, 30_000 - 11, 977))}
    assert remove_benchmark_text(odd_docs, items).columns == odd_docs.columns
    assert benchmark_overlaps(no_docs, items).count() == 0
    assert all(r["n_hit"] == 0 for r in benchmark_overlaps(odd_docs, items.limit(0)).collect())
