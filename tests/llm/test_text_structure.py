"""Fingerprints, repeated stretches and conversation repair on small made-up rows, against brute force."""

import random
import re
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fieldtally.llm import conversation_repair, fingerprints, periodic_runs

SPACES = "\x20\x09-\x0D"


def shingles(text):
    w = re.findall(f"[^{SPACES}]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())


def test_fingerprints_estimate_shared_text(spark):
    rng = random.Random(8)
    word = lambda: f"w{rng.randrange(5000)}"
    book = [word() for _ in range(6000)]
    rows = [(1, book, book[1000:1800]), (2, book[:3000] + [word() for _ in range(3000)], book), (3, book, [word() for _ in range(6000)])]
    rows = [(i, " ".join(a), " ".join(b)) for i, a, b in rows]
    odd = [(4, "One two", "one\ttwo"), (5, "one two", "one three"), (6, None, ""), (7, "word", " \n"), (None, "a", "a")]
    table = spark.createDataFrame(rows + odd + odd[:1], "own long, `text` string, `other text` string")
    found = fingerprints.fingerprinted(table, {"text": "a", "other text": "b"})
    assert found.columns == ["own", "a", "b"]
    got = {r[0]: tuple(r)[1:] for r in found.select(
        "own", fingerprints.likeness(F.col("a"), F.col("b")), fingerprints.containment(F.col("b"), F.col("a")), F.size("a"),
        fingerprints.merged(F.col("a"), F.col("b"))).collect()}
    for i, a, b in rows:
        a, b = shingles(a), shingles(b)
        assert abs(got[i][0] - len(a & b) / min(len(a), len(b))) < 0.1 and abs(got[i][1] - len(a & b) / len(b)) < 0.1
        assert abs(got[i][2] * fingerprints.ONE_IN / len(a) - 1) < 0.15
    assert {i: got[i][0] for i in (4, 5, 6, 7, None)} == {4: 1, 5: 0, 6: 1, 7: 0, None: 1}
    assert got[6][1] is None and got[6][3] == []
    both = spark.createDataFrame([(f"{a} . . . . . {b}",) for _, a, b in rows[2:]], "text string")
    whole = set(fingerprints.fingerprinted(both, {"text": "both"}).first()[0])
    # Only shingles across the seam are missing from the merged fingerprint.
    assert set(got[3][3]) <= whole and len(whole) - len(got[3][3]) < 10
    assert fingerprints.fingerprinted(table.limit(0), {"text": "a"}).count() == 0


def plain_runs(w, least, times):
    runs = {}
    for q in range(1, len(w) // times + 1):
        i = 0
        while i + q < len(w):
            start = i
            while i + q < len(w) and w[i] == w[i + q]:
                i += 1
            if i - start + q >= max(least, times * q) and i > start:
                runs.setdefault((start, i - start + q), q)
            i += 1
    return sorted((s, n, q) for (s, n), q in runs.items())


@pytest.mark.parametrize(("least", "times"), [(24, 3), (9, 4)])
def test_runs_match_brute_force(spark, least, times):
    rng = random.Random(1)
    texts = [None, "", " \n", "one", " ".join(["ha"] * 3000), "x" * 9000, " ".join("ab" * 11), " ".join("Ab" * 12)]
    for _ in range(300):
        w = []
        for _ in range(rng.randrange(5)):
            period = [rng.choice(rng.choice(["ab", "abcdefgh"])) for _ in range(rng.choice([1, 2, 3, 5, 8, 13, 30]))]
            w += [period[i % len(period)] for i in range(rng.choice([3, 10, 24, 30, 60, 100]))]
            w += rng.choices("abcdefghxyz", k=rng.randrange(10))
        texts.append(rng.choice(["", "\n\t"]) + rng.choice([" ", "\r\n "]).join(w))
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] * 2, "doc_id int, text string, runs int").repartition(3)
    found = periodic_runs.repeated_stretches(table, least, times).collect()
    assert len(found) == 2 * len(texts)
    for doc, runs, collapsed in found:
        w = re.findall(f"[^{SPACES}]+", texts[doc] or "")
        want = plain_runs(w, least, times) if len(w) < 3000 else [(0, 3000, 1)]
        assert [tuple(r) for r in runs] == want
        again = {i for s, n, q in want for i in range(s + q, s + n)}
        assert collapsed == " ".join(x for i, x in enumerate(w) if i not in again)
    assert periodic_runs.repeated_stretches(table.limit(0)).count() == 0


def cheapest(roles, faults):
    """All ways to edit each turn, with every number of insertions that can help."""
    costs = {"K": 0, "R": 3, "D": 4}
    ways = []
    for edits in product("KRD", repeat=len(roles)):
        if any(e != "D" and f in "bd" for e, f in zip(edits, faults)):
            continue
        price = sum(costs[e] + 3 * (e != "D" and f == "t") for e, f in zip(edits, faults))
        for gaps in product(range(3), repeat=len(roles) + 1):
            letters = [("I", "ua")] * gaps[0]
            for e, r, n in zip(edits, roles, gaps[1:]):
                letters += [] if e == "D" else [(e, r if e == "K" else "ua")]
                letters += [("I", "ua")] * n
            names = "".join(x[1] if len(x[1]) == 1 else "?" for x in letters)
            start = names.startswith("s")
            body = names[start:]
            fits = len(body) % 2 == 0 and (body or not start) and all(c in ("?", "ua"[k % 2]) for k, c in enumerate(body))
            if fits:
                text = "I" * gaps[0] + "".join(e + "I" * n for e, n in zip(edits, gaps[1:]))
                ways.append((price + 3 * sum(gaps), text))
    return min(ways)


def test_repairs_are_the_cheapest(monkeypatch):
    rng = random.Random(3)
    cases = [("", ""), ("s", "-"), ("a", "t"), (" ", "-")]
    cases += [("".join(rng.choices("suua ax", k=n)), "".join(rng.choices("---tbd", k=n))) for n in (1, 2, 3, 4) for _ in range(25)]
    want = [cheapest(*c) for c in cases]
    assert [conversation_repair.lightest_repair(*c) for c in cases] == want
    # Long conversations are searched in blocks; the blocks don't show in the result.
    roles, faults = "".join(rng.choices("suuaa", k=300)), "".join(rng.choices("----tbd", k=300))
    monkeypatch.setattr(conversation_repair, "BLOCK", 1000)
    whole = conversation_repair.lightest_repair(roles, faults)
    for block in (1, 2, 7):
        monkeypatch.setattr(conversation_repair, "BLOCK", block)
        assert [conversation_repair.lightest_repair(*c) for c in cases] == want
        assert conversation_repair.lightest_repair(roles, faults) == whole


def test_conversations_are_repaired(spark):
    # Made-up chat turns, deliberately damaged.
    rows = [(1, 0, "system", "Rules."), (1, 1, "user", "Hi?"), (1, 1, "user", "Hi?"), (1, 4, "user", "Yes."),
            (2, None, "assistant", "Late."), (2, 7, "user", " \n"), (2, 7, None, None),
            (None, 3, "user", "Cut"), (None, 4, "assistant", "Fine! "), (3, None, "tool", "Sum."),
            (4, 0, "user", "A."), (4, 1, "assistant", "B."), (4, 2, "user", "A."), (4, 3, "assistant", "C.")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, rows string")
    got = {r[0]: (*tuple(r)[1:8], "|".join(f"{t.role}:{t.text}" for t in r[8]))
           for r in conversation_repair.repaired_conversations(table.repartition(5)).collect()}
    assert got == {
        1: (2, 0, 1, 0, 2, 7, "KKDR", "system:Rules.|user:Hi?|assistant:Yes."),
        2: (0, 2, 0, 0, 2, 11, "IKDD", "user:|assistant:Late."),
        None: (0, 0, 0, 1, 0, 3, "KK", "user:Cut|assistant:Fine! "),
        3: (0, 0, 0, 0, 0, 4, "D", ""),
        4: (0, 0, 1, 0, 0, 7, "KKDIK", "user:A.|assistant:B.|user:|assistant:C."),
    }
    assert conversation_repair.repaired_conversations(table.limit(0)).count() == 0


def test_runs_need_three_periods():
    with pytest.raises(ValueError, match="three periods"):
        periodic_runs._runs_of_texts(pa.array(["a b"]), 24, 2)
