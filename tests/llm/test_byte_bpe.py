"""Byte-level BPE against the tiktoken library, and exact round trips."""

import hashlib
import random

import pytest
import tiktoken

from storelens.llm import byte_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Made-up texts: contractions, white space of all kinds, scripts, long words.
ODD = [
    None, "", " ", "\n", "  \n ", "it's we're I'll 'tis '' 's's x'", " 's", "a  b\n\nc \t d ", "１２ ١٢ x1y2", "été ß 漢字 🙂🙂 é",
    "<|endoftext|> [INST]", "a b  c　", "x" * 3000 + " " * 500 + "ab" * 700, "'" * 50 + "re", "\x00\x1c\x85 ​",
]


@pytest.fixture(scope="module")
def reference():
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_bpe.read_ranks(), special_tokens={})


def test_encodes_like_tiktoken_and_decodes(spark, reference):
    rng = random.Random(7)
    alphabet = ["'", "s", "re", "ll", " ", "  ", "\n", "1", "é", "!", "the", "𐞁", "Ᲊ", "漢"]
    texts = ODD + ["".join(rng.choices(alphabet, k=rng.randint(1, 80))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string")
    rows = byte_bpe.decode(byte_bpe.encode(docs)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.token_ids == reference.encode_ordinary(text), text
        assert bytes(row.decoded) == text.encode()
        assert row.piece_starts == sorted(set(row.piece_starts)) and row.piece_starts[:1] == ([0] if text else [])


def test_digests(spark, reference):
    docs = spark.createDataFrame([(1, "Hello, world"), (2, None), (2, None)], "doc_id long, text string")
    rows = sorted(byte_bpe.digests(docs).collect())
    ids = reference.encode_ordinary("Hello, world")
    sha = lambda b: hashlib.sha256(b).hexdigest()
    assert rows[0][:4] == (1, len(ids), sha(" ".join(map(str, ids)).encode()), sha(b"Hello, world"))
    assert rows[1][:4] == rows[2][:4] == (2, 0, sha(b""), sha(b""))
    assert byte_bpe.digests(docs.limit(0)).collect() == []
