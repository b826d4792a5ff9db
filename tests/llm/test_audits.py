"""Filter audit, dataset manifest and fingerprints against plain Python, on small made-up rows."""

import hashlib
import itertools
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fareline.llm import filter_audit, fingerprints, manifest
from fareline.llm.ordering import counted_before

DOCS = "doc_id long, text string, lang string, source string, n_chars long, tree string, mask string"
WORDS = re.compile("[^\x20\x09-\x0D]+")


def made_up_documents(n=140, seed=5):
    """(doc_id, text, lang, source, n_chars) with copies, nulls, blanks of all kinds and gaps between ids."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)] + ["LOUD", "a|b", "x y", "é", "日本"]
    texts = ["", " \t ", "A" * 40, "one two", None]
    texts += [rng.choice([" ", "\n", "  "]).join(rng.choices(vocabulary[:rng.choice([5, 150, 405])], k=rng.choice([3, 199, 200, 260])))
              for _ in range(25)]
    ids = sorted(rng.sample(range(-3000, 9000), n))
    return [(i, t, rng.choice(["en", "en", "en", "de", "é", "", None]), rng.choice(["s1", "s2", "", None]),
             None if rng.random() < 0.1 else len(t or "")) for i, t in zip(ids, rng.choices(texts, k=n))]


def table(spark, rows):
    # The last two columns clash with names that the operators use themselves.
    return spark.createDataFrame([(*r, "x", "y") for r in rows], DOCS).repartition(5)


def failed_filters(rows):
    least, failed = {}, {}
    for i, t, *_ in rows:
        least[t or ""] = min(i, least.get(t or "", i))
    for i, t, *_ in rows:
        t = t or ""
        words = WORDS.findall(t)
        failed[i] = "".join(f for f, bad in zip("ABCDE", (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words),
            100 * len(re.findall("[A-Z]", t)) > 2 * len(t), bool(re.search(r"[#$%&*|]", t)), i > least[t])) if bad)
    return failed


def test_filter_audit_equals_running_every_order(spark):
    rows = made_up_documents()
    rng = random.Random(1)
    labels = [(r[0], rng.choice([0, 1, None]), rng.choice([0, 1])) for r in rows[::2]]
    got = filter_audit.filter_interactions(
        table(spark, rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    failed, good = failed_filters(rows), {i for i, q, _ in labels if q == 1}
    toxic, expected = {i for i, _, t in labels if t == 1}, {}
    for part in {r[3] or "" for r in rows}:
        members, shares = [r[0] for r in rows if (r[3] or "") == part], Counter()
        for order in map("".join, itertools.permutations("ABCDE")):
            left = members
            for step, f in enumerate(order, 1):
                gone = [i for i in left if f in failed[i]]
                left = [i for i in left if f not in failed[i]]
                shares[f] += len(gone)
                expected[part, order, step] = [
                    len(left), len(gone), sum(f in failed[i] for i in members) - len(gone),
                    sum(failed[i] == f for i in members), len(good & set(gone)), len(toxic & set(gone))]
        for (p, order, step), counts in expected.items():
            if p == part:
                counts.append(shares[order[step - 1]])
    assert {(r[0], r[1], r[2]): list(r[3:]) for r in got} == expected and len(got) == len(expected)


def test_filter_audit_of_odd_tables(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.filter_interactions(table(spark, []), labels).count() == 0
    rows = [(None, "t", None, "s", 1), (4, "t", None, "s", 1), (4, "t", None, "s", 1), (5, "t", None, "s", 1), (None, "u", None, "s", 1)]
    last = filter_audit.filter_interactions(table(spark, rows), labels).where("filter_order = 'EABCD' AND step = 1").first()
    assert (last["removed"], last["kept"]) == (2, 3)  # the later id, and the row without one


def test_counters_do_not_run_into_each_other():
    huge = (1 << 63) - 1
    counts = filter_audit.order_counts("ABC", [{"mask": 7, "n": huge, "good": huge, "toxic": 0}])
    assert set(counts["removed"][:, 0].tolist()) == {huge} and not counts["removed"][:, 1:].any()
    assert counts["kept"].tolist() == [[0, 0, 0]] * 6 and (counts["redundant"][:, 1:] == huge).all()


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def reduced(nodes, proofs):
    """The root over ``nodes``, each a (digest, members); adds each member's siblings to ``proofs``."""
    while len(nodes) > 1:
        runs = [nodes[i:i + 2] for i in range(0, len(nodes), 2)]
        for run in runs:
            for k, (_, members) in enumerate(run):
                for m in members:
                    proofs[m] += [d for j, (d, _) in enumerate(run) if j != k]
        nodes = [(digest(*[d for d, _ in run]), [m for _, members in run for m in members]) for run in runs]
    return nodes[0]


def written(v):
    return "-" if v is None else f"{len(str(v).encode())}:{v}"


@pytest.mark.parametrize("levels", [2, 10])
def test_manifest_equals_plain_trees(spark, levels, monkeypatch):
    rows = made_up_documents()
    prove = manifest.prove
    monkeypatch.setattr(manifest, "prove", lambda leaves: prove(leaves, levels))
    got = {r["doc_id"]: r for r in manifest.document_manifest(table(spark, rows)).collect()}
    leaf = {i: digest(*map(written, (i, source, lang, n, text))) for i, text, lang, source, n in rows}
    proofs, subroots, above = {i: [] for i in leaf}, {}, []
    for lang in sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode())):
        top, members = reduced([(leaf[r[0]], [r[0]]) for r in rows if r[2] == lang], proofs)
        subroots |= dict.fromkeys(members, top)
        above.append((top, members))
    root, _ = reduced(above, proofs)
    assert len(got) == len(rows)
    for i, _, _, _, n in rows:
        r = got[i]
        assert (r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) == (leaf[i], subroots[i], root, digest(*proofs[i]))
        sound = n is None or zlib.crc32(str(i).encode()) % 7 != 0
        assert r["verified"] == sound == (r["folded_root"] == root)


def test_manifest_of_odd_tables(spark):
    assert manifest.document_manifest(table(spark, [])).count() == 0
    one = manifest.document_manifest(table(spark, [(1, None, None, None, None)])).first()
    assert one["leaf"] == one["subroot"] == one["root"] == one["folded_root"] and one["proof_sha256"] == digest()
    big = (1 << 62) + 1
    rows = [(None, "a", "en", "s", 1), (None, "a", "en", "s", 1), (big, "b", "en", "s", 1), (big, "b", "en", "s", 1), (3, "c", "de", "s", 1)]
    got = manifest.document_manifest(table(spark, rows)).collect()
    assert Counter(r["doc_id"] for r in got) == {None: 2, big: 2, 3: 1} and len({r["root"] for r in got}) == 1


def test_edited_texts_and_their_likeness(spark):
    rows = made_up_documents()
    rng = random.Random(2)
    long = [" ".join(f"{rng.choice('abcdefgh')}{rng.randint(0, 9999)}" for _ in range(3000)) for _ in range(2)]
    last = rows[-1][0]
    rows += [(last + 100, long[0], "en", "s", 1), (last + 101, long[0][:9000] + "!" + long[0][9000:], "en", "s", 1), (last + 5000, long[1], "en", "s", 1)]
    got = {r["doc_id"]: r for r in fingerprints.fingerprint_edits(table(spark, rows)).collect()}
    assert len(got) == len(rows)
    by_text = {}
    for (i, text, *_), (_, after, *_) in zip(rows, rows[1:] + rows[:1]):
        text, after, r = text or "", after or "", got[i]
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), digest(edited))
        assert by_text.setdefault(text, r["fingerprint"]) == r["fingerprint"]
        assert 0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1
        assert (text != edited or r["near_edited"] == 1) and (text != after or r["near_next"] == 1)
    assert len(set(by_text.values())) == len({t for t in by_text if t})+ ("" in by_text)
    a, b, c = (got[last + k] for k in (100, 101, 5000))
    assert a["near_next"] > 0.98 and a["near_edited"] > 0.49  # the next text is nearly the same
    assert b["near_next"] < 0.01 and 0.48 < b["near_edited"] < 0.52 and c["near_next"] < 0.01


def test_fingerprints_of_odd_tables(spark):
    assert fingerprints.fingerprint_edits(table(spark, [])).count() == 0
    rows = [(None, "b", None, None, 1), (7, "a", None, None, 1), (7, "a", None, None, 1)]
    got = fingerprints.fingerprint_edits(table(spark, rows)).collect()
    assert sorted((r["doc_id"] or 0, r["near_next"]) for r in got) == [(0, 0.0), (7, 0.0), (7, 1.0)]


def test_anchors_depend_on_nothing_around_them():
    rng = random.Random(4)
    passage = "".join(rng.choices("abcdefghij klmnop", k=3000))
    alone = fingerprints.anchors(passage).tolist()
    inside = fingerprints.anchors("é" * 50 + "before it " + passage + " and after").tolist()
    assert any(inside[i:i + len(alone)] == alone for i in range(len(inside)))
    runs = len(passage) - fingerprints.RUN + 1
    assert 0.05 < len(alone) / runs < 0.11  # two in 25 runs have their least inner run at an edge


def test_numbering_over_several_ranges(spark):
    keys = [-5000, -3, 0, 1, 2, 70, 4096, 1 << 40]
    counts = spark.createDataFrame([(k, i + 1, g) for i, k in enumerate(keys) for g in "ab"], "key long, n long, g string")
    got = {(r["g"], r["key"]): r["before"] for r in counted_before(counts, keys[0], keys[-1], "g", width=4).collect()}
    assert got == {(g, k): sum(range(i + 1)) for i, k in enumerate(keys) for g in "ab"}
