import random
from collections import Counter

import numpy as np

from lokerflow.llm import quality

SYLLABLES = ["the", "an", "re", "tion", "er", "in", "ou", "st", "ble", "and"]


def plain_counts(text):
    words = text.split()
    lines = [x for x in text.split("\n") if x.strip()]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    covered = {i + j for i, w in enumerate(windows) if w in often for j in range(5)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def prose(rng, words):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words))


def test_counts_match_plain_ones():
    rng = random.Random(1)
    for n in range(300):
        text = "".join(rng.choice(["a ", "b ", "ab\n", "é ", "| ", "\n", "\t", "#x "]) for _ in range(n % 60))
        assert quality.text_statistics(text)[:5] == plain_counts(text), text


def test_outliers_go_and_prose_stays(make_docs):
    rng = random.Random(2)
    good = [(i, prose(rng, rng.randint(20, 400))) for i in range(600)]
    junk = [(1000 + i, " ".join(w + "$$$" for w in prose(rng, 200).split())) for i in range(60)]
    shouting = [(2000 + i, prose(rng, 200).upper().replace(" ", "!! ")) for i in range(60)]
    found = {r["doc_id"]: r["kept"] for r in quality.quality_verdicts(make_docs(good + junk + shouting)).collect()}
    assert all(found[i] for i, _ in good)
    assert not any(found[i] for i, _ in junk + shouting)


def test_odd_documents(odd_docs, no_docs):
    found = quality.quality_verdicts(odd_docs)
    assert found.count() == odd_docs.count()
    verdicts = {r["doc_id"]: (r["n_words"], r["base_failed"], r["kept"]) for r in found.collect()}
    assert verdicts[1] == verdicts[2] == verdicts[3] == (0, True, False)
    assert verdicts[5][0] == 30_000 and verdicts[5][1]  # its words repeat
    kept = quality.keep_good_documents(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == 0
    assert quality.quality_verdicts(no_docs).count() == quality.keep_good_documents(no_docs).count() == 0


def test_small_tables_and_small_sources_are_judged(make_docs):
    rng = random.Random(3)

    def rows(first, n, lang, source, end=""):
        texts = [" ".join(w + end for w in prose(rng, 150).split()) for _ in range(n)]
        return [(first + i, t, lang, source, len(t)) for i, t in enumerate(texts)]

    def kept(table):
        return {r["doc_id"] for r in quality.quality_verdicts(make_docs(table)).where("kept").collect()}

    junk = rows(1000, 15, "en", "web", "$$$")
    assert kept(rows(0, 135, "en", "web") + junk) == set(range(135))
    # A small source beside a large one of its language, and a language of its own.
    small = rows(2000, 5, "en", "forum") + rows(3000, 5, "en", "forum", "$$$") + rows(4000, 3, "xx", None, "$$$")
    assert kept(rows(0, 400, "en", "web") + small) == {*range(400), *range(2000, 2005)}


def plain_outliers(texts, tries=100):
    """Verdicts by the most compact share that many random starts find."""
    rows = [quality.text_statistics(t) for t in texts]
    n_words, x = np.array([r[0] for r in rows]), np.array([r[5:] for r in rows])
    rng, floor, best = np.random.default_rng(1), np.diag(np.square(quality.FLOORS)), None

    def distances(core):
        spread = np.cov(x[core].T, bias=True) + floor
        d = x - x[core].mean(axis=0)
        return np.linalg.slogdet(spread)[1], np.einsum("ij,jk,ik->i", d, np.linalg.inv(spread), d)

    for _ in range(tries):
        core = rng.choice(len(x), 8, replace=False)
        for _ in range(30):
            size, far = distances(core)
            core = np.argsort(far, kind="stable")[:int(np.ceil(quality.CORE_SHARE * len(x)))]
        size, far = distances(core)
        best = min(best or (size, far), (size, far), key=lambda b: b[0])
    middle, limit = (quality._chi2_point(z, x.shape[1]) for z in (0.0, quality.CUTOFF))
    scale = max(1.0, np.quantile(best[1], 0.5, method="inverted_cdf") / middle)
    return best[1] * n_words / (n_words + quality.HALF_WEIGHT_WORDS) <= scale * limit


def test_verdicts_equal_those_of_many_random_starts(make_docs):
    rng = random.Random(4)
    texts = [prose(rng, rng.randint(20, 300)) for _ in range(230)]
    texts += [" ".join(w + "$" * rng.randint(0, 3) for w in prose(rng, 150).split()) for _ in range(40)]
    texts += [prose(rng, 150).upper() for _ in range(30)]
    found = {r["doc_id"]: r["kept"] for r in quality.quality_verdicts(make_docs(list(enumerate(texts)))).collect()}
    assert [found[i] for i in range(len(texts))] == plain_outliers(texts).tolist()
