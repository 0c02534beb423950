import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from lokerflow.llm import simhash
from lokerflow.llm.components import components


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text))
    grams = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_fingerprint_matches_bit_counts():
    for text in ["", "One", "a b", "A b C d a b c", "é É ß\u00a0x y\vz w " * 9]:
        assert simhash.fingerprint(text) % (1 << 64) == plain_fingerprint(text)


def test_spark_hash_is_the_same(spark):
    assert spark.range(1).select(F.xxhash64(F.lit("a b c"))).first()[0] % (1 << 64) == \
        xxhash.xxh64_intdigest("a b c", 42)


def test_links_connect_what_all_pairs_connect(spark):
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for _ in range(5):  # dense groups around one fingerprint
        centre = rng.getrandbits(64)
        prints |= {centre ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(5))) % (1 << 64) for _ in range(60)}
    signed = [int(np.uint64(p).astype(np.int64)) for p in prints]
    rows = spark.createDataFrame([(p,) for p in signed], "print long")
    for distance in (0, 1, 3, 5):
        near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= distance]
        for limit in (1 << 17, 8):  # the small one forces finer signatures
            found = {r["node"]: r["root"] for r in
                     components(simhash.linked_fingerprints(rows, distance, limit)).collect()}
            assert {p: found.get(p, p) for p in signed} == groups(signed, near), (distance, limit)


def test_components_of_a_long_chain(spark):
    order = list(range(300))
    random.Random(5).shuffle(order)
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(7, 7), (1000, 1001)], "a long, b long")
    found = {r["node"]: r["root"] for r in components(links).collect()}
    assert {n: found.get(n, n) for n in range(300)} == dict.fromkeys(range(300), 0)
    assert found[1001] == 1000


def test_odd_documents(odd_docs, no_docs):
    found = simhash.near_duplicate_classes(odd_docs)
    by_id = {r["doc_id"]: r for r in found.collect()}
    assert found.count() == odd_docs.count()
    assert {by_id[i]["component_id"] for i in (1, 2, 3)} == {1}
    assert by_id[6]["component_id"] == 5 and by_id[9]["component_id"] == 9
    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 4, 5, 7, 9]
    assert simhash.near_duplicate_classes(no_docs).count() == simhash.drop_near_duplicates(no_docs).count() == 0
