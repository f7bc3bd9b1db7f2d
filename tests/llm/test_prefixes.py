"""The prefix tree against one built turn by turn in plain Python."""

import hashlib
import random

from ledgerlens.llm.prefixes import prefix_tree

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_tree(conversations):
    """``conversations``: id -> list of (role, text)."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        kids = {n for n in below if len(n) == len(node) + 1}
        leaves = [n for n in below if not any(m[: len(n)] == n and m != n for m in below)]
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(node))))
        out.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(kids), len(leaves),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(out, key=str)


def found(df):
    return sorted((tuple(r) for r in df.select(COLUMNS).collect()), key=str)


def test_conversations_that_part_at_every_place(spark):
    # Chat turns made up for the test: they share openings of 0 to 11 turns.
    pick, said = random.Random(5), {}
    for c in range(60):
        base = said.get(pick.randrange(60), [])
        said[c] = base[: pick.randrange(12)] + [(pick.choice("ab"), pick.choice(["x", "é", "", "long text"])) for _ in range(pick.randrange(5))]
    said[200_001], said[100_003] = said[7], said[7]
    rows = [(c, i, r, t, 0, 1) for c, turns in said.items() for i, (r, t) in enumerate(turns)]
    pick.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int, a int")
    assert found(prefix_tree(turns, spark.createDataFrame([(c,) for c in said], "conv_id long"))) == plain_tree(said)


def test_odd_rows(spark):
    # Chat turns made up for the test.
    rows = [(1, 0, "user", "Hi"), (1, 0, "user", "Hi"), (1, None, None, None), (2, None, "", ""), (2, 3, "user", "Hi"), (None, 0, "user", "Hi"), (3, 1, "user", "w" * 100_000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    want = {1: [("", ""), ("user", "Hi"), ("user", "Hi")], 2: [("", ""), ("user", "Hi")], 3: [("user", "w" * 100_000)]}
    assert found(prefix_tree(turns)) == plain_tree(want)
    assert prefix_tree(turns.limit(0)).count() == 0
