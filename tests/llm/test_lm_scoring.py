import random
from collections import Counter

import numpy as np

from lokerflow.llm import lm_scoring as lm


def sentences(rng, n):
    """Alternating kinds of words, so that neighbours say what comes between them."""
    kinds = [["red", "blue", "green"], ["cat", "dog", "bird"], ["runs", "sleeps", "eats"]]
    return " ".join(rng.choice(kinds[i % 3]) for i in range(n))


def mean(scored):
    rows = scored.collect()
    return sum(r["log_likelihood"] for r in rows) / sum(r["n_words"] for r in rows)


def test_held_out_text_scores_above_shuffled_text(make_docs):
    rng = random.Random(1)
    words, network = lm.fit(make_docs([(i, sentences(rng, 300)) for i in range(400)]).select("text"))
    held_out = [(i, sentences(rng, 200)) for i in range(20)]
    shuffled = [(i, " ".join(rng.sample(t.split(), 200))) for i, t in held_out]
    ordered = mean(lm.score(make_docs(held_out), words, network))
    assert ordered > -1.5  # choosing among three words costs 1.1
    assert ordered > mean(lm.score(make_docs(shuffled), words, network)) + 1
    assert ordered > mean(lm.score(make_docs(held_out), words, lm.Network())) + 3


def test_every_word_is_a_training_example(make_docs):
    texts = make_docs([(1, "a b c"), (2, None), (3, "d")] + [(i, f"e{i} f g " * 700) for i in range(4, 12)]).select("text")
    words = lm.vocabulary(texts)
    known = texts.sparkSession.sparkContext.broadcast(lm.pa.array(words))
    packed = [bytes(r["units"]) for r in lm._sequences(texts.coalesce(1), known).collect()]
    found = Counter(words[u] for p in packed for turn in range(3) for u in lm._masked(p, turn, 3)[:, -1])
    assert found == Counter(w for r in texts.collect() for w in (r["text"] or "").split())


def test_short_documents_train_the_network(make_docs):
    _, network = lm.fit(make_docs([(1, "red cat runs")]).select("text"))
    assert (network.flat() != lm.Network().flat()).any()


def test_probabilities_add_up_to_one():
    examples = np.zeros((lm.UNITS, 5), dtype=np.int16)
    examples[:, :4] = [5, lm.OUTSIDE, 4000, 17]
    examples[:, 4] = np.arange(lm.UNITS)
    assert abs(np.exp(lm.Network().log_probabilities(examples)).sum() - 1) < 1e-3


def test_a_score_is_the_sum_over_words(make_docs):
    """One word at a time, with the whole softmax written out."""
    rng = random.Random(7)
    text = sentences(rng, 50) + " unusual cat"
    words, network = lm.fit(make_docs([(i, sentences(rng, 200)) for i in range(30)]).select("text"))
    known, v = lm.pa.array(words), network.values
    units = [int(u) for u in lm._units(lm.pa.array(text.split()), known)]
    total = float(lm._log_inside(lm.pa.array(text.split()), np.array(units), network.spelling).sum())
    for at, unit in enumerate(units):
        sides = [units[at + s] if 0 <= at + s < len(units) else lm.OUTSIDE for s in lm.SIDES]
        hidden = np.tanh(sum(v["context"][i][u] for i, u in enumerate(sides)))
        for logits, right in ((v["class_out"] @ hidden + v["class_bias"], unit // lm.CLASS),
                              (v["word_out"][unit // lm.CLASS] @ hidden + v["word_bias"][unit // lm.CLASS], unit % lm.CLASS)):
            total += float(logits[right] - np.log(np.exp(logits.astype(float)).sum()))
    scored = lm.score(make_docs([(1, text)]), words, network).first()
    assert abs(scored["log_likelihood"] - total) < 1e-3 * abs(total)


def test_rare_words_are_told_apart_by_their_spelling(make_docs):
    parts = [a + b for a in "bdklmnprst" for b in "ae"]
    known = [a + b + c for a in parts for b in parts for c in parts]
    random.Random(3).shuffle(known)
    words, network = lm.fit(make_docs([(i, " ".join(known[i::50])) for i in range(50)]).select("text"))
    usual = next(w for w in known if w not in words)
    found = {r["doc_id"]: r["log_likelihood"] for r in lm.score(
        make_docs([(1, usual), (2, "xqzv" + usual[-2:])]), words, network).collect()}  # the second word is made up
    assert found[1] > found[2] + 5
    after, pairs = np.exp(network.spelling[:lm.PAIRS_AT]), np.exp(network.spelling[lm.PAIRS_AT:])
    assert np.allclose(after.reshape(lm.CONTEXTS, -1).sum(axis=1), 1, atol=1e-3)
    assert np.allclose(np.bincount(lm._mixed(np.arange(len(pairs)), lm.ENDINGS), weights=pairs), 1, atol=1e-3)


def test_odd_documents(odd_docs, no_docs):
    found = {r["doc_id"]: r for r in lm.pseudo_likelihood(odd_docs).collect()}
    assert (found[1]["n_words"], found[1]["log_likelihood"], found[1]["mean_log_likelihood"]) == (0, 0.0, None)
    assert found[5]["n_words"] == 30_000 and found[5]["log_likelihood"] < 0
    assert lm.pseudo_likelihood(no_docs).count() == 0


def test_vocabulary_holds_the_most_frequent_words(spark, monkeypatch):
    monkeypatch.setattr(lm, "WORDS", 6)
    texts = [" ".join(f"w{i}" for i in range(10) for _ in range(times)) for times in (1, 2)]
    texts += ["w7 " * 40, "w3 w3 w3 w9", None]
    found = lm.vocabulary(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert found == ["w7", "w3", "w9", "w0", "w1", "w2"]
