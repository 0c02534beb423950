import random

from lokerflow.llm import token_counts as tc

PARTS = ["a", "b's", " ", "  ", "\n", "é", "1", "22", "'re", "don't", "!!", "<X>", "　", "foo bar", "\t "]


def test_edited_counts_equal_whole_encoding():
    rng = random.Random(1)
    counter = tc.Counter(tc.read_ranks(tc.default_vocabulary()))
    for _ in range(3000):
        text = "".join(rng.choices(PARTS, k=rng.choice([0, 3, 40, 200])))
        tree = tc.TokenTree(text, counter)
        for _ in range(3):
            start = rng.randint(0, len(text))
            end = rng.randint(start, min(len(text), start + rng.choice([0, 3, 60])))
            new = "".join(rng.choices(PARTS, k=rng.randint(0, 4)))
            text = text[:start] + new + text[end:]
            tree.edit(start, end, new)
            assert tree.total == len(counter.encoding.encode_ordinary(text)), (text, start, end, new)


def test_an_edit_encodes_little_again():
    counter = tc.Counter(tc.read_ranks(tc.default_vocabulary()))
    tree = tc.TokenTree("some words " * 50_000, counter)
    tree.edit(300_000, 300_004, "other")
    assert 0 < tree.encoded_again < 500


def test_many_edits_in_a_long_text_keep_leaves_small():
    counter = tc.Counter(tc.read_ranks(tc.default_vocabulary()))
    text = "1.1.1.1." * 20_000
    tree = tc.TokenTree(text, counter)
    for start in reversed(range(0, len(text), 8)):
        tree.edit(start, start + 7, "<IP>")
    assert tree.text == "<IP>." * 20_000
    assert tree.total == len(counter.encoding.encode_ordinary(tree.text))
    assert tree.encoded_again < 20 * len(text)


def test_documents(make_docs, odd_docs, no_docs):
    def shout(text):
        return [(i, i + 3, "THE") for i in range(len(text) - 2) if text.startswith("the", i)]

    row = tc.token_counts(make_docs([(1, "the cat and the dog")]), shout).first()
    assert (row["n_edits"], row["n_tokens"]) == (2, 5)
    found = {r["doc_id"]: r for r in tc.token_counts(odd_docs, shout).collect()}
    assert found[1]["n_tokens"] == found[2]["n_tokens"] == 0 and found[7]["n_tokens"] > 1000
    assert tc.token_counts(no_docs, shout).isEmpty()
