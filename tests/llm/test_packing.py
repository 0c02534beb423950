import random
from collections import Counter, defaultdict

from lokerflow.llm import jobs, packing


def test_every_word_is_packed_once_without_conflicts(make_docs):
    rng = random.Random(6)
    copies = [" ".join(f"c{k}w{i}" for i in range(40)) for k in range(3)]
    rows = [(i, rng.choice(copies) if i % 3 == 0 else " ".join(f"d{i}w{j}" for j in range(rng.randint(1, 250))),
             "en", rng.choice(["a", "a", "b", None]), 0) for i in range(400)]
    found = packing.pack(make_docs(rows), capacity=100, group_pieces=150).collect()
    words, bins = defaultdict(list), defaultdict(list)
    for r in sorted(found, key=lambda r: (r["doc_id"], r["piece"])):
        words[r["doc_id"]] += r["text"].split()
        bins[r["sequence"]].append(r)
    assert {i: t.split() for i, t, *_ in rows} == words
    for held in bins.values():
        assert sum(r["n_words"] for r in held) <= 100
        texts = [rows[r["doc_id"]][1] for r in held]
        assert len(texts) == len(set(texts))


def test_tightest_compatible_sequence_is_chosen():
    # Sizes 7, 6 and 3: the copy of the first piece skips the tighter sequence.
    assert packing.best_fit([7, 6, 3], ["a", "b", "c"], [1, 2, 1], capacity=10) == [0, 1, 1]
    assert packing.best_fit([7, 6, 3], ["a", "b", "c"], [1, 2, 3], capacity=10) == [0, 1, 0]
    assert packing.best_fit([7, 6, 3], ["a", "b", "a"], [1, 2, 3], capacity=10, source_share=0.9) == [0, 1, 1]


def plain_fit(sizes, sources, clusters, capacity, limit):
    """Every sequence is looked at for every piece; returns the pieces of each."""
    held = []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        fits = []
        for number, pieces in enumerate(held):
            left = capacity - sum(sizes[p] for p in pieces) - sizes[i]
            same = [sizes[p] for p in pieces if sources[p] == sources[i]]
            if left >= 0 and clusters[i] not in [clusters[p] for p in pieces] and (
                    not same or sum(same) + sizes[i] <= limit):
                fits.append((left, number))
        if fits:
            held[min(fits)[1]].append(i)
        else:
            held.append([i])
    return held


def test_equals_a_plain_search_of_all_sequences():
    rng = random.Random(8)
    for _ in range(200):
        n = rng.randint(0, 40)
        sizes = [rng.randint(1, 20) for _ in range(n)]
        sources, clusters = ([rng.choice(kinds) for _ in range(n)] for kinds in (["a", "b", "c", None], range(30)))
        held = plain_fit(sizes, sources, clusters, 20, 10)
        poor = [i for pieces in held if sum(sizes[p] for p in pieces) < 19 for i in pieces]
        again = plain_fit(*[[x[i] for i in sorted(poor)] for x in (sizes, sources, clusters)], 20, 20)
        good = [pieces for pieces in held if sum(sizes[p] for p in pieces) >= 19]
        if len(good) + len(again) < len(held):
            held = good + [[sorted(poor)[i] for i in pieces] for pieces in again]
        found = packing.best_fit(sizes, sources, clusters, 20)
        assert {frozenset(p) for p in held} == {frozenset(i for i in range(n) if found[i] == s) for s in set(found)}


def filled(sizes, sources):
    found = packing.best_fit(sizes, sources, list(range(len(sizes))))
    return sum(sizes) / packing.CAPACITY / len(set(found)), found


def test_few_sources_fill_the_sequences():
    for sources in (["a"] * 4000, ["a"] * 3600 + ["b"] * 400):
        assert filled([100] * 4000, sources)[0] > 0.95


def test_many_sources_are_mixed():
    rng = random.Random(9)
    sizes, sources = [rng.randint(50, 900) for _ in range(3000)], [rng.choice("abcdef") for _ in range(3000)]
    fill, found = filled(sizes, sources)
    words = Counter()
    for size, source, sequence in zip(sizes, sources, found):
        words[sequence, source] += size
    over = {sequence for (sequence, _), n in words.items() if n > packing.CAPACITY / 2}
    assert fill > 0.95 and len(over) < 0.05 * len(set(found))


def test_near_copies_are_kept_apart(spark, make_docs, tmp_path):
    words = [f"w{i}" for i in range(500)]
    rows = [(i, " ".join([*words, f"last{i}"]), "en", f"source{i}", 0) for i in range(8)]
    make_docs(rows).write.parquet(f"{tmp_path}/documents.parquet")
    groups = {r["component_id"] for r in jobs.near_duplicates(spark, str(tmp_path)).collect()}
    found = jobs.pack_sequences(spark, str(tmp_path)).collect()
    assert groups == {0} and len(found) == len({r["sequence"] for r in found}) == 8


def test_odd_documents(odd_docs, no_docs):
    found = packing.pack(odd_docs).collect()
    assert sum(r["n_words"] for r in found) == 60_000 + 1 + 1 + 5 + 2 * 4
    assert packing.pack(no_docs).count() == 0
