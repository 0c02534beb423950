import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from lokerflow.llm.token_alignment import ByteLevel, align, usual_links

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def encoders():
    a = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")


def cut(encoders, text):
    """(id, start, end) of both tokenizers' tokens, from the libraries themselves; None if bytes change."""
    a, b = encoders
    letters = ByteLevel(open(f"{FOLDER}/byte_bpe_50k.json", "rb").read()).pieces if not hasattr(cut, "a") else cut.a
    cut.a = letters
    raw, sides = f" {text}".encode(), []
    ids_b = b.encode(text)
    for ids, pieces in ((a.encode(f" {text}", add_special_tokens=False).ids, letters.__getitem__),
                        (ids_b, lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                         else b.id_to_piece(i).replace("▁", " ").encode())):
        at, side = 0, []
        for i in ids:
            side.append((i, at, at + len(pieces(i))))
            at += len(pieces(i))
        if b"".join(map(pieces, ids)) != raw:
            return [], []
        sides.append(side)
    return sides


def plain(encoders, texts):
    """All figures by comparing every token with every other."""
    docs = [cut(encoders, t) if t else ([], []) for t in texts]
    links = [[(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]] for a, b in docs]
    held = Counter(pair for doc in links for pair in set(doc))
    most = {}
    for (a, _), n in held.items():
        most[a] = max(n, most.get(a, 0))
    out = []
    for (a, b), doc in zip(docs, links):
        ends, groups, start = sorted({x[2] for x in a} & {y[2] for y in b}), [], 0
        for end in ends:
            groups.append("|".join(",".join(str(x[0]) for x in side if start < x[2] <= end) for side in (a, b)))
            start = end
        out.append((len(a), len(b), len(groups), len(doc), ";".join(groups),
                    sum(held[p] == most[p[0]] for p in doc), sum(held[p] for p in doc)))
    return out


def test_equals_comparing_all_tokens(spark, make_docs, encoders):
    rng = random.Random(5)
    parts = ["token", "izer", "Über", "漢字", "🙂", " ", "  ", "\n", "\t ", "1234", "don't", "é", "ß", ".", "<s>",
             "<|endoftext|>", "</s>", "<0x41>", " ", "\x00", "naïve", "antidisestablishment"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 40))) for _ in range(60)]
    texts += [None, "", " ", "a▁b changes its bytes", "the same text", "the same text", "\n " * 4000 + "end"]
    docs = make_docs(list(enumerate(texts)))
    got = {r[0]: tuple(r)[1:] for r in usual_links(align(docs)).collect()}
    for i, expected in enumerate(plain(encoders, texts)):
        assert got[i] == expected, texts[i]


def test_odd_and_empty_tables(spark, odd_docs, no_docs):
    rows = usual_links(align(odd_docs, ["doc_id", "row", "n_words"])).collect()
    assert len(rows) == odd_docs.count() and {r["row"] for r in rows} == {"mine"}
    assert [r["n_a"] for r in rows if r["doc_id"] == 9] == [4, 4]
    assert usual_links(align(no_docs)).count() == 0
