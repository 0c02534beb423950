import itertools
import json
import random
import time
from collections import defaultdict

from pyspark.sql import functions as F

from lokerflow.llm import mixing


def test_targets_stop_at_three_times_the_size():
    targets = mixing.weighted_targets({"a": 10, "b": 500, "c": 490, "d": 0}, {"a": 5, "b": 2, "c": 1, "d": 5})
    assert targets == {"a": 30.0, "b": 970 * 2 / 3, "c": 970 / 3, "d": 0.0}


def test_flow_repeats_as_little_as_possible():
    taken = mixing.route({'["a"]': 100, '["a","b"]': 100, '["b"]': 100}, {"a": 150, "b": 150})
    assert taken == {'["a"]': 100, '["a","b"]': 100, '["b"]': 100}
    taken = mixing.route({'["a"]': 100, '["a","b"]': 100}, {"a": 200, "b": 200})
    assert taken == {'["a"]': 200, '["a","b"]': 200}


def cheapest_mix(capacity, targets, max_uses):
    """Most words that the targets can take, and their least price, by trying every split of every pattern."""
    options = []
    for pattern, words in capacity.items():
        sources = json.loads(pattern)
        splits = itertools.product(range(words * max_uses + 1), repeat=len(sources))
        options.append([dict(zip(sources, split)) for split in splits if sum(split) <= words * max_uses])
    best = (0, 0)
    for chosen in itertools.product(*options):
        given = {s: sum(split.get(s, 0) for split in chosen) for s in targets}
        if all(given[s] <= targets[s] for s in targets):
            best = min(best, (-sum(given.values()), price(capacity, [sum(split.values()) for split in chosen])))
    return best


def price(capacity, taken):
    return sum(mixing.USE_COSTS[i // words] for words, n in zip(capacity.values(), taken) for i in range(n))


def test_flow_equals_the_best_of_all_splits():
    rng = random.Random(3)
    for _ in range(60):
        patterns = rng.sample(['["a"]', '["b"]', '["a","b"]', '["b","c"]', '["a","c"]'], 3)
        capacity = {p: rng.randint(1, 2) for p in patterns}
        targets = {s: rng.randint(0, 4) for s in sorted({s for p in patterns for s in json.loads(p)})}
        taken = mixing.route(capacity, targets, 2)
        found = (-sum(taken.values()), price(capacity, [taken[p] for p in capacity]))
        assert found == cheapest_mix(capacity, targets, 2)


def test_ten_thousand_overlapping_sources():
    rng = random.Random(5)
    names = [f"site{i}" for i in range(10_000)]
    capacity = {json.dumps([n]): rng.randint(1, 10**6) for n in names}
    capacity |= {json.dumps(sorted(rng.sample(names, 3))): rng.randint(1, 10**6) for _ in names}
    targets = {n: rng.randint(1, 10**6) for n in names}
    began = time.process_time()
    taken = mixing.route(capacity, targets)
    assert time.process_time() - began < 60
    assert sum(targets.values()) * 0.95 < sum(taken.values()) <= sum(targets.values())


def test_sources_come_near_their_targets(make_docs):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randint(1, 60), "en", rng.choice(["a"] * 5 + ["b", "c", None]), 0) for i in range(3000)]
    docs = make_docs(rows)
    mix = mixing.Mixture(docs, F.array("source"), mixing.cycled(5, 2, 1), keep=["doc_id", "source"])
    taken = defaultdict(int)
    for r in mix.uses().collect():
        assert 0 <= r["uses"] <= 3
        taken[r["source"]] += r["size"] * r["uses"]
    assert all(abs(taken[s] - t) <= 60 for s, t in mix.targets.items())
    words = sum(len(r["text"].split()) for r in mix.documents().collect())
    assert words == sum(taken.values())
    again = mixing.Mixture(docs.repartition(3), F.array("source"), mixing.cycled(5, 2, 1), keep=["doc_id", "source"])
    assert again.uses().exceptAll(mix.uses()).isEmpty()


def test_odd_documents(odd_docs, no_docs):
    mix = mixing.Mixture(odd_docs, F.array("source"), mixing.cycled(5, 2, 1), keep=["doc_id"])
    assert mix.uses().count() == odd_docs.count()
    assert mix.documents().columns == odd_docs.columns
    assert mixing.Mixture(no_docs, F.array("source"), mixing.cycled(1)).documents().isEmpty()
