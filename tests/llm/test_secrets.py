"""Secret spans against Python's regular expressions; ownership; redaction.

All credentials here are made up for the test.
"""

import hashlib
import random
import re

import pytest

from storelens.llm.secrets import EXAMPLE_REPOSITORIES, copied_examples, find_secrets, redact_secrets

PATTERNS = {
    "assign": (r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]+)", 32),
}


def expected(text):
    found = [(m.start(), k, m.end(), name) for k, (name, (p, least)) in enumerate(PATTERNS.items()) for m in re.finditer(p, text or "") if len(m[1]) >= least]
    return [f"{name}:{start}:{end}" for start, _, end, name in sorted(found)]


def made_up_texts():
    rng = random.Random(2)
    parts = ["token=", "secret: '", 'API_KEY" = "', "passwd", "é🙂 ", "AKIA", "AKIAABCDEFGH1234", "0123456789abcdef", "=", " ", "x.y-z_9", "Password :", "\n", "ſecret=abcdefghij", "a" * 31]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(150)]
    return texts + [None, "", "token=secret: abcdefghijk", "token=abcdefgh " * 3000, "b" * 300_000 + " password=12345678"]


def test_base_spans(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "s", 1) for i, t in enumerate(texts)] + [(0, texts[0], None, 1)], "doc_id long, text string, source string, spans int")
    got = find_secrets(docs).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        spans = expected(texts[r.doc_id])
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s.startswith(k) for s in spans) for k in PATTERNS]
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest(), texts[r.doc_id]
        assert [s for s in r.spans.split(",") if s and not s.startswith("opaque")] == spans
    assert find_secrets(docs.limit(0)).collect() == []


@pytest.fixture()
def owned(spark):
    copied, opaque = "token=example-token-1", "Zk81mQpR7sT2vWx9YbNc4DfG"
    rows = [(i, f"é {copied} end", f"owner{i}") for i in range(6)]
    rows += [(10, f"see {opaque} and password=hunter2hunter2", "owner1"), (11, "plain", "owner1"), (12, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_ownership_tells_examples_from_live_values(owned):
    got = {r.doc_id: r for r in find_secrets(owned).collect()}
    assert (got[0].n_live, got[0].n_examples) == (0, 1)
    assert (got[10].n_live, got[10].n_examples) == (2, 0)
    assert got[10].spans == "opaque:4:28,assign:33:56"


def test_redaction(owned):
    got = {r.doc_id: r for r in redact_secrets(owned).collect()}
    assert got[0].text == "é [EXAMPLE KEY] end"
    assert got[10].text == "see [SECRET] and [SECRET]"
    assert (got[11].text, got[12].text) == ("plain", None)
    assert redact_secrets(owned).columns == owned.columns


def test_redaction_of_long_texts_with_overlaps(spark):
    hexes = "0123456789abcdef" * 2
    text = f"{'é' * 5000} {hexes}api_key=abcdefgh1 {'z ' * 5000}token={hexes}!"
    docs = spark.createDataFrame([(1, text, "s")], "doc_id long, text string, source string")
    assert redact_secrets(docs).first().text == f"{'é' * 5000} [SECRET] {'z ' * 5000}[SECRET]!"


def test_repositories_take_part(spark):
    """Made-up values: one in many repositories of two owners, one in as many of a single owner, one in few."""
    many = range(EXAMPLE_REPOSITORIES)
    rows = [("a" if i % 2 else "b", i, "copied") for i in many] + [("a", i, "own") for i in many] + [("a", 1, "few"), ("b", 2, "few")]
    found = spark.createDataFrame([(owner, i, [(0, 0, 9, value)]) for owner, i, value in rows], "owner string, repository int, spans array<struct<start:int,kind:int,end:int,value:string>>")
    assert [tuple(r) for r in copied_examples(found).collect()] == [("copied", 2, EXAMPLE_REPOSITORIES)]
