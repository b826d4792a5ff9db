"""Vectors, conversations and archives on small made-up rows."""

import numpy as np
from pyspark.sql import functions as F

from fareline.llm import conversations, fixity, vector_duplicates


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    centers = rng.normal(size=(30, 12))
    points = np.concatenate([c + rng.normal(scale=s, size=(20, 12)) for c in centers for s in (0.2, 0.45)]).astype(np.float32)
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(5000, points[3].tolist()), (5001, (points[3] * 2).tolist())]
    odd = [(9000, None), (9001, [0.0] * 12), (9002, [float("nan")] * 12), (9003, [None] * 12), (9004, []), (9005, [1.0, 2.0])]
    unit = np.array([p for _, p in rows], np.float64)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    least = np.arange(len(rows))
    for _ in rows:
        least = np.minimum(least, np.where(linked, least[None, :], len(rows)).min(axis=1))
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    for block in (2000, 200):
        found = {r["vec_id"]: r for r in vector_duplicates.near_duplicate_vectors(
            table, cell_size=60, block=block).collect()}
        for k, (i, _) in enumerate(rows):
            assert (found[i]["n_links"], found[i]["component_id"]) == (linked[k].sum(), rows[least[k]][0])
            assert found[i]["kept"] == (found[i]["component_id"] == i)
        assert all((found[i]["n_links"], found[i]["component_id"]) == (0, i) for i, _ in odd)
    assert vector_duplicates.near_duplicate_vectors(table.limit(0)).count() == 0


def test_every_link_is_found_among_many_cells(spark):
    rng = np.random.default_rng(9)
    points = rng.normal(size=(4000, 64))
    points[2000:] = points[:2000] + rng.normal(scale=0.45, size=(2000, 64))  # pairs at a cosine of about 0.91
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r["n_links"] for r in vector_duplicates.near_duplicate_vectors(table, cell_size=100).collect()}
    assert [found[i] for i in range(len(points))] == links.tolist()


def test_snapshots_of_longer_conversations_are_dropped(spark):
    # Chat turns made up for this test.
    talk = [("user", "hi"), ("assistant", "hello"), ("user", None), ("assistant", "<|im_end|> bye")]
    rows = [(c, t, *talk[t]) for c, n in ((1, 2), (2, 4), (3, 4), (4, 1), (5, 3)) for t in range(n)]
    rows += [(6, 0, "user", "hi"), (6, 1, "assistant", "other"), (7, 0, "assistant", "hello"), (7, 1, "user", "hi"),
             (2, 1, "assistant", "hello"), (None, 0, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("position", F.lit(0))
    got = {(r["conv_id"], r["segment"]): r for r in conversations.chat_texts(turns).collect()}
    assert {k: (r["n_turns"], r["copies"]) for k, r in got.items()} == {(2, 0): (4, 2), (6, 0): (2, 1), (7, 0): (2, 1)}
    assert got[6, 0]["text"] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nother<|im_end|>\n"
    assert got[2, 0]["text"].count("<|im_end|>") == 4
    parts = conversations.chat_texts(turns, segment_turns=3).where("conv_id = 2").orderBy("segment").collect()
    assert "".join(r["text"] for r in parts) == got[2, 0]["text"] and len(parts) == 2
    assert conversations.chat_texts(turns.limit(0)).count() == 0


def test_audit_names_exactly_the_damaged_records(spark):
    rows = [(f"a{i % 3}", i * 70_000, f"record {i}") for i in range(300)] + [(None, 1, "x"), ("a0", None, "y"), ("a1", 5, None)]
    # The replica is damaged on purpose.
    damaged = {70_000 * 7: None, 70_000 * 100: "rotten", 70_000 * 299: "rotten"}
    replica = [(a, o, damaged.get(o, r)) for a, o, r in rows if not (o in damaged and damaged[o] is None)] + [("a9", 3, "new")]
    kind = "archive string, offset long, record string"
    a, b = spark.createDataFrame(rows, kind), spark.createDataFrame(replica, kind)
    for span in (1 << 20, 1000):
        found = {(r["archive"], r["offset"]): r["status"] for r in fixity.audit_replica(a, b, span=span, fanout=4).collect()}
        assert found == {("a1", 490_000): "missing", ("a1", 7_000_000): "changed", ("a2", 20_930_000): "changed", ("a9", 3): "extra"}
    assert fixity.audit_replica(a, a).count() == 0 and fixity.audit_replica(a.limit(0), b.limit(0)).count() == 0
