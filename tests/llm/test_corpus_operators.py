"""Corpus operators on small made-up tables, against brute force or exact round trips."""

import hashlib
import math
import os
import random
import re
import zipfile
import zlib
from base64 import b32encode
from collections import Counter, defaultdict
from io import BytesIO

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fieldtally.llm import (credentials, decontamination, language_id, mixing, ngram_jaccard, score_search, sharding,
                            token_counts, toxicity, web_archives, zip_directory)
from fieldtally.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_shingles int"


def words(rng, n, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: near copies of several bases, exact copies, a shared passage and odd rows."""
    rng = random.Random(5)
    out, shared = [], words(rng, 30)
    for _ in range(12):
        base = words(rng, rng.choice([8, 40, 90, 130]))
        for _ in range(rng.choice([1, 2, 9])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = rng.choice(["new", "Other", "ÉTÉ"])
            out.append(" ".join(copy))
        out.append(" ".join(words(rng, 25) + shared + words(rng, 25)))
    return out + [None, "", " \n", "one two", "One\ttwo", "one two three", "x" * 5000, " ".join(["ha"] * 3000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "xx", None if i % 11 == 0 else f"s{min(i, 3) % 3}", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[3], (None, "no id at all here", None, None, None)], DOCS).repartition(5).cache()


def shingles(text, size=5):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + size]) for i in range(max(len(w) - size + 1, 1))} if w else set()


def linked_groups(texts):
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b in range(a):
                common = len(x & sets[b])
                if common and 100 * common >= 80 * len(x | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return sets, root


def test_near_duplicates_match_all_pairs(docs, texts, monkeypatch):
    # Small blocks, so that groups are dealt out as pairs of blocks.
    monkeypatch.setattr(ngram_jaccard, "BLOCK", 4)
    sets, root = linked_groups(texts)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_jaccard.near_duplicates(docs).collect()}
    assert got.pop(None) == (1, None)
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("nodes", [3, 1024])
def test_links_of_each_document_are_all_counted(spark, texts, monkeypatch, nodes):
    monkeypatch.setattr(ngram_jaccard, "COUNTED_NODES", nodes)
    monkeypatch.setattr(ngram_jaccard, "_COLUMNS", 50)
    sets = [shingles(t) for t in texts]
    linked = lambda x, y: len(x & y) > 0 and 100 * len(x & y) >= 80 * len(x | y)
    want = {i: sum(linked(x, y) for k, y in enumerate(sets) if k != i) for i, x in enumerate(sets)}
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    assert {r["doc_id"]: r["n_links"] for r in ngram_jaccard.near_duplicates(table).collect()} == want


def test_one_document_of_each_group_stays(docs, texts):
    _, root = linked_groups(texts)
    kept = ngram_jaccard.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect() if r["doc_id"] is not None) == sorted(set(root))


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)}


@pytest.mark.parametrize("part_bytes", [1 << 20, 150])
def test_benchmark_windows_match_brute_force(spark, docs, texts, monkeypatch, part_bytes):
    # A part may hold the whole benchmark, or an item or two.
    monkeypatch.setattr(decontamination, "PART_BYTES", part_bytes)
    monkeypatch.setattr(decontamination, "FILTER_BITS", 1 << 12)
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    long_one = next(t for t in texts if t and len(t.split()) > 80)
    items = [(10, " ".join(long_one.split()[5:40])), (9, "one, TWO"), (8, None), (7, "..."), (6, "ha " * 12), (6, "ha " * 12), (6, "ha " * 14), (None, texts[0][:60])]
    windows = defaultdict(set)
    for item, text in items:
        w = split(text)
        for k in range(max(len(w) - 9, 1) if w else 0):
            windows[tuple(w[k:k + 10])].add(item)
    want = {}
    for doc, text in enumerate(texts):
        w, hit, found = split(text), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k:k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found |= windows[tuple(w[k:k + n])] - {None}
        want[doc] = (len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest(), bool(hit))
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r[0]: tuple(r)[1:6] for r in decontamination.contamination_report(docs, bench).collect() if r[0] is not None}
    assert got == want
    clean = {r["doc_id"] for r in decontamination.without_benchmark(docs, bench).collect()} - {None}
    assert clean == {d for d, w in want.items() if not w[4]}
    assert decontamination.without_benchmark(docs, bench.limit(0)).count() == docs.count()


@pytest.mark.parametrize("part_bytes", [1 << 20, 40])
def test_short_benchmark_items_remove_only_their_own_text(spark, scratch, monkeypatch, part_bytes):
    monkeypatch.setattr(decontamination, "PART_BYTES", part_bytes)
    passage = " ".join(f"word{i}" for i in range(12))
    spark.createDataFrame([(1, "Yes"), (2, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(1, "yes, this is a text of its own"), (2, "yes!"), (3, f"yes {passage[:-7]} ends"), (4, "yes " + passage[:53]), (5, None), (6, "yes yes")]
    kept = corpus_pipeline.drop_benchmark_passages(spark, spark.createDataFrame(rows, "doc_id long, text string"), scratch)
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 4, 5, 6]


def test_best_matches_are_exact(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=8)]) for i in range(300)] + [(300 + i, [1.0] * 8) for i in range(40)]
    odd = [(900, None), (901, [None] * 8), (902, [math.nan] * 8), (None, [1.0] * 8)]
    got = score_search.best_matches(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"),
                                    F.col("vec_id") % 20 == 0, k=7)
    ids, vectors = np.array([r[0] for r in rows]), np.floor(64 * np.array([r[1] for r in rows])).astype(int)
    want = []
    for q, v in zip(ids, vectors):
        if q % 20 == 0:
            scores = vectors @ v
            best = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:7]
            want += [(q, k + 1, ids[i], scores[i]) for k, i in enumerate(best)]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_posting_lists_end_early_and_stay_exact():
    """Blocks searched in turn: later ones read fewer lists, and scores stay exact with zeros, repeated ids and large values."""
    rng = np.random.default_rng(5)
    vectors = np.floor(64 * rng.normal(size=(900, 16)) * rng.integers(0, 2, size=(900, 16))).astype(np.int64)
    vectors[::50] *= 40
    vectors[7] = 0
    ids = np.arange(900) // 2 * 2
    queries, names = vectors[:30], ids[:30]
    best = np.full((30, 5), score_search._NONE)
    found = []
    for a in range(0, 900, 300):
        block = vectors[a:a + 300]
        rows, ends = score_search._postings(block)
        assert len(rows) == np.count_nonzero(block) == ends[-1]
        for part in score_search.ImpactIndex(ids[a:a + 300], block, rows, ends).search(names, queries, best):
            found += zip(*(x.tolist() for x in part))
    scores = np.where(names[:, None] == ids, score_search._NONE, queries @ vectors.T)
    assert (best == np.sort(scores, axis=1)[:, :-6:-1]).all()
    for i in range(30):
        want = [(ids[j], scores[i, j]) for j in np.lexsort((ids, -scores[i].astype(float)))[:5]]
        assert set(want) <= {(v, s) for q, v, s in found if q == names[i]}


def test_search_over_several_blocks(spark, monkeypatch):
    """Vectors of different lengths and a repeated row, in many small blocks."""
    monkeypatch.setattr(score_search, "BLOCK", 16)
    monkeypatch.setattr(score_search, "QUERY_BLOCK", 4)
    rng = np.random.default_rng(8)
    rows = [(i, [float(x) for x in rng.normal(size=3 + i % 3)]) for i in range(200)]
    rows.append(rows[33])
    got = score_search.best_matches(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=4)
    whole = [(i, np.floor(64 * np.pad(v, (0, 5 - len(v)))).astype(int)) for i, v in rows]
    want = []
    for q, x in whole[:200:20]:
        best = sorted((-int(x @ v), i) for i, v in whole if i != q)[:4]
        want += [(q, r + 1, i, -s) for r, (s, i) in enumerate(best)]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_archives_give_back_every_page(spark):
    pages = [(5, "http://a/\r\nx", "<p>ä</p>"), (2, None, "<p>ä</p>"), (3, "http://b", None), (4, "http://c", ""), (9, "http://d", "z" * 99999), (None, "e", "only")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder, packages = web_archives.write_packages(table)
    rows = {r["page_id"]: r for r in web_archives.read_packages(spark, folder, packages).collect()}
    assert len(rows) == len(pages)
    first = {5: 2, 4: 3}
    for page, _, html in pages:
        body, row = (html or "").encode(), rows[page]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(body), b32encode(hashlib.sha1(body).digest()).decode())
        assert (row["record_type"], row["refers_to"]) == (("revisit", first[page]) if page in first else ("response", None))
        assert row["payload"] == (None if page in first else body)


def test_zip_directory_reads_wide_and_narrow_entries():
    file = BytesIO()
    with zipfile.ZipFile(file, "w") as archive:
        archive.writestr("a.txt", b"first")
        with archive.open("b.bin", "w", force_zip64=True) as member:
            member.write(b"second")
        archive.comment = b"PK made up comment"
    found = zip_directory.members(file, len(file.getvalue()))
    for member, want in zip(found, (b"first", b"second")):
        file.seek(zip_directory.data_offset(file, member))
        assert file.read(member.size) == want


def test_secrets_and_linked_parts(spark):
    # All credentials here are made up for the test.
    key, access = "Ab+/" * 10, "AKIA" + "Z9" * 8
    rows = [(1, f"é password = 'hunter2hunter2' token=short Secret: \"{'x' * 9}\""), (2, f"id {access} then {key} end"), (3, f"only {key} here"),
            (4, f"{access} {'word ' * 80} {key}"), (5, None), (6, "0" * 40 + " AKIAshort"), (7, " ".join(["token=abcdefgh1"] * 700))]
    got = {r["doc_id"]: r for r in credentials.secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for doc, text in rows:
        text = text or ""
        base = [(m.start(), 0, m.end()) for m in re.finditer(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.I | re.A) if len(m[2]) >= 8]
        base += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        base += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        listed = ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(base))
        assert got[doc]["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
    assert [d for d, r in sorted(got.items()) if r["n_linked"]] == [2]
    assert got[2]["spans"] == f"access:3:23,key:29:69"


def test_parts_are_linked_across_long_values(spark):
    # All credentials here are made up for the test.
    long, address = "x" * 600, "https://db.example.org"
    rows = [(1, f"token={long} login=alice {address}"), (2, f"token=abcdefgh1 login={long} {address}"),
            (3, f"{address} login=alice token={long}"), (4, f"token={long} {'word ' * 41}login=alice {address}")]
    got = {r["doc_id"]: r for r in credentials.secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1]["spans"] == "assign:0:606,login:607:618,endpoint:619:641"
    assert {d: r["n_linked"] for d, r in got.items()} == {1: 2, 2: 1, 3: 2, 4: 0}


def test_token_counts_equal_the_tokenizer(spark, docs, texts, monkeypatch):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    count = lambda t: len(tokenizer.encode(t or "", add_special_tokens=False))
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts.token_counts(docs, file, words_apart=True).collect()}
    assert all(got[i] == (len((t or "").encode()), count(t)) for i, t in enumerate(texts))
    counter = token_counts.TokenCounter(open(file, encoding="utf-8").read(), False)
    for text in [" ".join(t for t in texts if t), "ab<|endoftext|>'ll " * 90, "x" * 3000 + " y z"]:
        assert counter.count_huge(text, 150, 8) == count(text)


def test_classifiers_on_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    odd = spark.createDataFrame([(-1, None, None), (-2, "123 ...", None)], "doc_id long, text string, lang string")
    found = language_id.languages(docs.select("doc_id", "text", "lang").union(odd)).join(docs, "doc_id", "left").collect()
    assert {r["doc_id"]: r["lang_pred"] for r in found if r["lang"] is None} == {-1: "und", -2: "und"}
    held = [r["lang"] == r["lang_pred"] for r in found if r["held_out"] and r["lang"]]
    assert sum(held) / len(held) > 0.95
    # Made-up labelled texts: one of two insults, some misspelt in the held-out part only.
    rng = random.Random(2)
    rows = [(i, " ".join(words(rng, 60, 90) + [rng.choice(["blockhead", "nitwits"])] * (i % 3 == 0)), int(i % 3 == 0)) for i in range(500)]
    spelt = [(i, t.replace("blockhead", "blokhead") if zlib.crc32(str(i).encode()) % 5 == 0 else t) for i, t, _ in rows]
    scores = toxicity.toxicity_scores(spark.createDataFrame([*spelt, (-5, None)], "doc_id long, text string"),
                                      spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")).collect()
    held = [r["predicted"] == int(r["doc_id"] % 3 == 0) for r in scores if r["held_out"] and r["doc_id"] >= 0]
    assert len(scores) == 501 and sum(held) / len(held) > 0.9


def test_texts_with_letters_stay_and_get_a_language(spark):
    rng = random.Random(6)
    made = {"xx": "abcdefg", "yy": "tuvwxyz"}  # two made-up languages of different letters
    rows = [(i, " ".join("".join(rng.choices(made[lang], k=5)) for _ in range(30)), lang) for i, lang in enumerate(["xx", "yy"] * 60)]
    odd = [(900, None, None), (901, "123 ...", None), (902, "", "xx")]
    table = lambda labelled: spark.createDataFrame([(i, t, lang if i % labelled == 0 else None) for i, t, lang in rows] + odd,
                                                   "doc_id long, text string, lang string")
    assert {r["doc_id"]: r["lang"] for r in language_id.identified(table(3)).collect()} == {i: lang for i, _, lang in rows}
    unlabelled = table(3).where("doc_id < 900 or text is null or text <> ''").withColumn("lang", F.lit(None).cast("string"))
    assert {r["doc_id"]: r["lang"] for r in language_id.identified(unlabelled).collect()} == {i: None for i, *_ in rows}


def test_mixture_meets_its_limits(spark, docs):
    rng = random.Random(4)
    rows = [(i, " ".join(words(rng, 20)), "big" if i % 10 else f"small{i % 3}") for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    used = mixing.mixture_schedule(table, repeats=3.0).collect()
    per_doc = Counter(r["doc_id"] for r in used)
    assert set(per_doc) == set(range(3000)) and max(per_doc.values()) == 3
    tokens = Counter()
    for r in used:
        tokens[r["source"]] += r["n_tokens"]
    weights = {r["source"]: r["weight"] for r in used}
    assert all(abs(tokens[s] / sum(tokens.values()) - w) < 0.01 for s, w in weights.items())
    plan = mixing.mixture_plan(table, None, 0.9, 10_000).collect()
    assert abs(-sum(r["weight"] * math.log(r["weight"]) for r in plan) - 0.9) < 1e-3
    mixed = mixing.mixed(docs)
    assert mixed.columns == docs.columns and {r["doc_id"] for r in mixed.collect()} == {r["doc_id"] for r in docs.collect()}


def test_rows_pass_whatever_their_columns_are_called(spark):
    rng = random.Random(9)
    rows = [(i, " ".join(words(rng, 20)), "s", *range(8)) for i in range(50)]
    names = "_row long, row long, own long, n long, epoch long, place long, block long, weight long"
    table = spark.createDataFrame(rows, f"doc_id long, text string, source string, {names}")
    bench = spark.createDataFrame([(1, "nothing of this is in any text")], "item_id long, text string")
    for kept in (ngram_jaccard.without_near_duplicates(table), mixing.mixed(table), decontamination.without_benchmark(table, bench)):
        assert kept.columns == table.columns and sorted(map(tuple, kept.collect())) == rows


def test_a_few_labelled_texts_teach_a_word(spark):
    # Made-up texts of the same words but for an insult, which stands in five of the labelled ones.
    rows = [(i, "some words that every text has " * (1 + i % 3) + "blockhead" * (i % 40 == 1), int(i % 40 == 1)) for i in range(240)]
    docs, labels = spark.createDataFrame(rows, "doc_id long, text string, toxic int"), [r for r in rows if zlib.crc32(str(r[0]).encode()) % 5]
    assert 4 <= sum(r[2] for r in labels) <= 6
    scores = {r["doc_id"]: r["score"] for r in toxicity.toxicity_scores(docs, docs.select("doc_id", "toxic")).collect()}
    assert min(scores[i] for i, _, y in rows if y) > max(scores[i] for i, _, y in rows if not y)


def test_sources_without_tokens_are_used_once(spark):
    rows = [(i, "some words of text", f"s{i % 2}") for i in range(1000)] + [(2000 + i, [None, "", " \n"][i % 3], "bare") for i in range(30)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    used = mixing.mixture_schedule(table, block_tokens=1000).collect()
    assert Counter(r["doc_id"] for r in used) == Counter(r[0] for r in rows)
    assert {r["source"]: r["weight"] for r in used} == {"s0": 0.5, "s1": 0.5, "bare": 0.0}
    assert {r["block"] for r in used if r["source"] == "bare"} == {0, 1, 2, 3}
    assert mixing.mixed(table.where("source = 'bare'")).count() == 30


def test_shards_are_even_and_keep_copies_together(spark):
    rows = [(i, "copy" if i < 200 else f"pair {i // 2}" if i < 400 else f"text {i}") for i in range(1003)] + [(None, None)] + [(5000 + i, "") for i in range(8)]
    placed = sharding.balanced_shards(spark.createDataFrame(rows, "doc_id long, text string"), shards=10).collect()
    slots, pairs = defaultdict(list), defaultdict(set)
    for r in placed:
        slots[r["shard"]].append(r["slot"])
        if r["doc_id"] is not None and 200 <= r["doc_id"] < 400:
            pairs[r["doc_id"] // 2].add(r["shard"])
    assert sorted(map(len, slots.values())) == [101] * 8 + [102] * 2
    assert len({r["shard"] for r in placed if r["doc_id"] and r["doc_id"] >= 5000}) == 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(s) == 1 for s in pairs.values()) >= 95


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for result in (ngram_jaccard.near_duplicates(none), ngram_jaccard.without_near_duplicates(none), credentials.secrets(none),
                   mixing.mixture_schedule(none), sharding.balanced_shards(none), toxicity.toxicity_scores(none, labels),
                   language_id.languages(none), web_archives.archived_pages(spark.createDataFrame([], "page_id long, url string, html string")),
                   score_search.best_matches(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.col("vec_id") > 0)):
        assert result.count() == 0
