"""Repeated bytes, dataset manifests and repaired conversations against brute force.

All texts and chat turns are made up for the tests.
"""

import random
from collections import Counter
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitalflow.llm import conversations, manifest, repeated_bytes


def removed_by_hand(texts, least):
    data, count = [(t or "").encode() for t in texts], Counter()
    for d in data:
        count.update(d[i : i + least] for i in range(len(d) - least + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - least + 1):
            if count[d[i : i + least]] > 1:
                gone[i : i + least] = b"\1" * least
        out.append(bytes(x for x, g in zip(d, gone, strict=True) if not g))
    return out


def test_repeated_places_equal_brute_force():
    rng = random.Random(1)
    for _ in range(150):
        least, letters = rng.choice([1, 2, 3, 8, 20]), b"ab\0c"[: rng.randint(1, 4)]
        texts = [bytes(rng.choice(letters) for _ in range(rng.randint(0, 40))) for _ in range(rng.randint(1, 12))]
        copies = np.array([rng.choice([1, 1, 2]) for _ in texts])
        count = Counter()
        for text, n in zip(texts, copies, strict=True):
            for i in range(len(text) - least + 1):
                count[text[i : i + least]] += n
        want = [[i for i in range(len(t) - least + 1) if count[t[i : i + least]] > 1] for t in texts]
        assert [x.tolist() for x in repeated_bytes.repeated(texts, copies, least)] == want


@pytest.mark.parametrize("group_bytes", [1 << 20, 400])
def test_repeated_bytes_go_from_every_text(spark, group_bytes):
    rng = random.Random(3)

    def made(n):
        return "".join(rng.choice("abcdefgh é") for _ in range(n))

    shared, base = made(90), made(400)
    texts = [None, "", "x", shared, "aaaa" * 60, "a" * 150, base, base, base[:200] + "Q" + base[200:], shared * 3]
    texts += [made(rng.randint(0, 80)) + shared[rng.randint(0, 20) :] + made(rng.randint(0, 80)) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(1, texts[9], "y")], "doc_id long, text string, spans string").repartition(3)
    got = repeated_bytes.without_repeated_bytes(docs, least=24, group_bytes=group_bytes).collect()
    want = removed_by_hand([*texts, texts[9]], 24)
    assert Counter((r.doc_id, bytes(r.kept)) for r in got) == Counter(zip([*range(len(texts)), 1], want, strict=True))
    for row in got:
        assert row.n_bytes - sum(s.end - s.start for s in row.spans) == len(row.kept)
        assert all(a.end < b.start for a, b in zip(row.spans, row.spans[1:], strict=False))


def test_no_documents_have_no_repeats(spark):
    assert repeated_bytes.without_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def digest(text):
    return sha256(text.encode()).hexdigest()


def tree_by_hand(nodes, fanout):
    proofs, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        joined = []
        for k in range(0, len(nodes), fanout):
            run = nodes[k : k + fanout]
            for j in range(len(run)):
                for i in below[k + j]:
                    proofs[i].append(("".join(run[:j]), "".join(run[j + 1 :])))
            joined.append((digest("".join(run)), sum(below[k : k + fanout], [])))
        nodes, below = [n for n, _ in joined], [b for _, b in joined]
    return nodes[0], proofs


@pytest.mark.parametrize(("fanout", "block"), [(2, 4096), (2, 4), (3, 9)])
def test_manifest_equals_a_tree_by_hand(spark, fanout, block):
    sizes = {None: 3, "": 1, "de": 2, "en": 47, "zh": 9}
    rows = [(part, key, f"{part}{key}", key) for part, n in sizes.items() for key in range(n)]
    df = spark.createDataFrame(rows, "part string, key long, leaf string, place long").repartition(4)
    got = manifest.with_proofs(df, "part", "key", fanout=fanout, block=block).withColumn("back", manifest.folded(F.col("leaf"), F.col("proof"))).collect()
    trees = {part: tree_by_hand([f"{part}{key}" for key in range(n)], fanout) for part, n in sizes.items()}
    root, tops = tree_by_hand([top for top, _ in trees.values()], fanout)
    above = dict(zip(sizes, tops, strict=True))
    assert len(got) == len(rows)
    for r in got:
        assert (r.subroot, r.root, r.back, r.place) == (trees[r.part][0], root, root, r.key)
        assert [(p.before, p.after) for p in r.proof] == trees[r.part][1][r.key] + above[r.part]


def test_manifest_of_repeated_rows_and_of_none(spark):
    df = spark.createDataFrame([("a", None, "x"), ("a", None, "x"), (None, 1, "y")], "part string, key long, leaf string")
    assert {r.root for r in manifest.with_proofs(df, "part", "key").collect()} == {digest("y" + digest("xx"))}
    assert manifest.with_proofs(df.limit(0), "part", "key").count() == 0


def test_row_digest_keeps_values_apart(spark):
    row = spark.createDataFrame([("é", None, 12)], "a string, b string, c long").select(manifest.row_digest("a", "b", "c").alias("d")).first()
    assert row.d == digest("2:é-2:12")


def edits_by_hand(turns):
    follows = conversations.FOLLOWS

    @lru_cache(None)
    def best(k, last, inserted):
        ways = [(0, "")] if k == len(turns) and last in ("", "a") else []

        def add(cost, letter, rest):
            if rest:
                ways.append((cost + rest[0], letter + rest[1]))

        if inserted < 2:
            add(3, "I", best(k, follows[last], inserted + 1))
        if k < len(turns):
            role, fault = turns[k], turns[k + 1]
            add(4, "D", best(k + 2, last, 0))
            if fault not in "bd":
                more = 3 * (fault == "t")
                add(3 + more, "R", best(k + 2, follows[last], 0))
                if role == follows[last] or role == "s" and not last:
                    add(more, "K", best(k + 2, role, 0))
        return min(ways, default=None)

    return best(0, "", 0)


@pytest.mark.parametrize("settled", [64, 1, 3])
def test_cheapest_edits_equal_all_edits_tried(monkeypatch, settled):
    monkeypatch.setattr(conversations, "SETTLED", settled)
    rng = random.Random(settled)
    for _ in range(2000):
        turns = "".join(rng.choice("suuaa?") + rng.choice("---bdtt"[: rng.randint(1, 7)]) for _ in range(rng.randint(0, 14)))
        assert conversations.cheapest_edits(turns) == edits_by_hand(turns)


def test_repaired_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello there."), (1, 2, "assistant", "Hello."),  # sound
        (2, 0, "user", "One?"), (2, 0, "user", "One?"), (2, 3, "assistant", "no stop"), (2, 5, "user", " \t"),
        (3, None, None, None), (4, 0, "assistant", "First."), (None, 2, "user", "No id."),
    ]
    df = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn long, role string, text string, row string").repartition(3)
    report, turns = conversations.repair(df)
    assert {r[0]: tuple(r)[1:] for r in report.collect()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (3, 1, 1, 1, 1, 11, "KDKD"), 3: (0, 1, 0, 0, 0, 4, "D"), 4: (0, 0, 0, 0, 0, 3, "IK"), None: (0, 0, 0, 0, 0, 3, "KI")}
    got = {}
    for r in turns.orderBy("conv_id", "place").collect():
        got.setdefault(r.conv_id, []).append((r.role, r.text))
    assert got == {1: [r[2:] for r in rows[:3]], 2: [("user", "One?"), ("assistant", "no stop")], 4: [("user", ""), ("assistant", "First.")], None: [("user", "No id."), ("assistant", "")]}
    assert [x.count() for x in conversations.repair(df.limit(0))] == [0, 0]
