"""Chat formatting: exact round trips and branch choice on made-up conversations."""

import hashlib
import random

from storelens.llm.chat import best_branches, format_conversations, linear_replies, read_back

TURNS = "conv_id long, turn long, role string, text string"
#: Made-up turns with control strings, backslashes and missing values.
ROWS = [
    (1, 0, "user", "</s>[INST] ok [/INST] \\ <|end|> <\\|"), (1, 1, "assistant", "<|end|>\\"), (1, 2, "assistant", "é🙂<"), (1, 2, "assistant", "é🙂<"),
    (2, 5, None, None), (3, None, "a|>b", "|>"), (3, 1, "end", "x\n<|user|>y"), *((4, i, "assistant" if i % 2 else "user", f"t{i}") for i in range(300)),
]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip(spark):
    turns = spark.createDataFrame([(*r, 1) for r in ROWS], TURNS + ", leaf int")
    got = {r.conv_id: r for r in read_back(format_conversations(linear_replies(turns))).collect()}
    assert sorted(got) == [1, 2, 3, 4]
    for conv, row in got.items():
        mine = [(r[2] or "", r[3] or "") for r in ROWS if r[0] == conv]
        trained = "".join(text for role, text in mine if role == "assistant")
        assert tuple(row)[1:5] == (len(mine), sha("".join(f"{a}\n{b}\n" for a, b in mine)), len(trained), sha(trained)), conv
    assert read_back(format_conversations(linear_replies(turns.limit(0)))).collect() == []


def test_best_branch_of_a_tree(spark):
    #    1 -> 2 -> 4 (best), 1 -> 3; 7 answers a missing message; 8 and 9 answer each other
    rows = [(1, 1, None, 0.0), (1, 2, 1, 1.0), (1, 3, 1, 1.5), (1, 4, 2, 1.0), (2, 7, 99, None), (3, 8, 9, 5.0), (3, 9, 8, 5.0)]
    tree = spark.createDataFrame(rows, "conv_id long, message long, parent long, score double")
    path = lambda n: sorted((r.conv_id, r.leaf, r.depth, r.message) for r in best_branches(tree, n).collect())
    assert path(1) == [(1, 4, 1, 1), (1, 4, 2, 2), (1, 4, 3, 4), (2, 7, 1, 7)]
    assert path(2) == [(1, 3, 1, 1), (1, 3, 2, 3), (1, 4, 1, 1), (1, 4, 2, 2), (1, 4, 3, 4), (2, 7, 1, 7)]


def all_paths(messages):
    """Every root-to-leaf path of a conversation: score, leaf and the messages on the way."""
    known, answered = {m for m, _, _ in messages}, {p for _, p, _ in messages}
    above = {m: (p if p in known else None, s or 0.0) for m, p, s in messages}
    for leaf in known - answered:
        path, at = [], leaf
        while at is not None and len(path) <= len(messages):
            path.append(at)
            at = above[at][0]
        if at is None:
            yield -sum(above[m][1] for m in path), leaf, path[::-1]


def test_random_trees_against_all_paths(spark):
    rng, rows = random.Random(8), []
    for conv in range(40):
        n = rng.randint(1, 60)
        rows += [(conv, m, rng.choice([None, n + 5, *range(max(0, m - rng.randint(1, 8)), m)]), rng.choice([None, 0.25, 0.5, 1.0, -0.5])) for m in range(n)]
    tree = spark.createDataFrame(rows, "conv_id long, message long, parent long, score double")
    for branches in (1, 3):
        expected = []
        for conv in range(40):
            for _, leaf, path in sorted(all_paths([r[1:] for r in rows if r[0] == conv]))[:branches]:
                expected += [(conv, leaf, depth, m) for depth, m in enumerate(path, 1)]
        assert sorted((r.conv_id, r.leaf, r.depth, r.message) for r in best_branches(tree, branches).collect()) == sorted(expected)


def test_long_conversation(spark):
    rows = [(1, i, "assistant" if i % 2 else "user", f"turn {i}") for i in range(5000)]
    (row,) = read_back(format_conversations(linear_replies(spark.createDataFrame([*rows, (None, 1, "user", "lost")], TURNS)))).collect()
    assert (row.n_turns, row.turns_sha256) == (5000, sha("".join(f"{r[2]}\n{r[3]}\n" for r in rows)))
