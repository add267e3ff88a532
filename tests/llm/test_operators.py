"""Operators on text collections, on small rows made up here, odd ones included."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tickgrid.llm import decontamination, line_dedup, mixing, near_dedup, quality_classifier, quality_rules, secret_scan, sharding, token_counts
from tickgrid.llm.gated_model import GatedModel, Lanes, Shape, Trainer
from tickgrid.llm.likelihood import log_likelihoods
from tickgrid.llm.perfect_hash import PerfectHash
from tickgrid.llm.textscan import scan

LONG = " ".join(f"word{i % 97} turns{i % 89}" for i in range(3000))
# Made-up rows: copies, near copies, blank, null and very long texts, a repeated row and a null id.
ROWS = [
    (1, "one two three four five six seven eight nine ten eleven twelve\nshared line of text", "a", 9),
    (2, "one two three four five six seven eight nine ten eleven twelve\nshared line of text", "a", 9),
    (3, "ONE two three four five six seven eight nine ten eleven twelve\nShared line of text\nnew", "b", 9),
    (4, "", "b", None), (5, None, None, 9), (6, "  \n\t ", "b", 9), (7, LONG, "c", 9), (8, "short", None, 9),
    (9, "totally other words stand in this text here and nowhere else at all", "c", 9),
    (9, "totally other words stand in this text here and nowhere else at all", "c", 9), (None, "no id but with some words", "a", 9),
]
SCHEMA = "doc_id bigint, text string, source string, size int"  # "size" clashes with a result column


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_scan_finds_words_like_a_plain_split():
    texts = ["A b", "", None, "ab c  d\x0b", "x" * 3_000_000, "a", "b"]
    found = scan(pa.array(texts))
    words = [w for t in texts for w in (t or "").encode().lower().split()]
    assert found.n_words.tolist() == [len((t or "").encode().split()) for t in texts]
    assert len(set(zip(words, found.hashes.tolist()))) == len(set(words)) == len(set(found.hashes.tolist()))


def test_perfect_hash_fills_its_slots():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 20_000).astype(np.uint64))
    built = PerfectHash.build(keys)
    assert sorted(PerfectHash(built.sizes, built.levels).slots(keys)) == list(range(len(keys)))


def test_model_gradient_and_lanes():
    shape, random = Shape(3, 4, 2, 5), np.random.default_rng(0)
    model = GatedModel.start(shape, 0, np.ones(shape.symbols))
    model.flat += random.normal(0, 0.2, model.flat.shape).astype(np.float32)
    window, state = random.integers(0, shape.symbols, (7, 6)), np.zeros((6, 5), np.float32)
    slope, _ = model.gradient(window, state)
    for at in random.integers(0, len(model.flat), 10):
        old, losses = model.flat[at], []
        for step in (0.01, -0.01):
            model.flat[at] = old + step
            losses.append(-model.log_likelihood(window, state)[0].astype(float).sum())
        model.flat[at] = old
        assert abs((losses[0] - losses[1]) / 0.02 - slope[at]) < 0.02
    symbols, first = random.integers(1, shape.symbols, 900).astype(np.int16), np.array([0, 500, 500, 520, 900])
    symbols[[499, 519, 899]] = 0
    alone = [model.log_likelihood(symbols[a:b, None], np.zeros((1, 5), np.float32))[0].sum() if b > a else 0 for a, b in zip(first[:-1], first[1:])]
    assert np.allclose(Lanes(symbols, first, 0, per_lane=300).scores(model, steps=16), alone, atol=0.01)


def test_model_learns_a_sequence():
    symbols = np.tile(np.array([1, 2, 3, 0], np.int16), 4000)
    lanes, shape = Lanes(symbols, np.arange(0, 16001, 4), 0, per_lane=1000), Shape(2, 4, 1, 8)
    model = GatedModel.start(shape, 0, np.bincount(symbols, minlength=shape.symbols))
    before = lanes.scores(model).sum()
    for _ in range(5):
        Trainer(model, warm_up=10).train(lanes)
    assert lanes.scores(model).sum() > before / 4


def test_likelihoods(docs, empty):
    got = log_likelihoods(docs, F.col("doc_id") != 9).collect()
    counts = Counter()
    for i, text, *_ in ROWS:
        if i is not None and i != 9:
            counts.update([*(text or "").lower().encode().split(), None])
    n, v = sum(counts.values()), len(counts)
    assert len(got) == len(ROWS)
    texts = {r[0]: r[1] for r in ROWS}
    for r in got:
        tokens = [*(texts[r["doc_id"]] or "").lower().encode().split(), None]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(counts[t] > 0 for t in tokens), n)
        assert math.isclose(r["base_score"], sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in tokens), rel_tol=1e-9)
        assert r["score"] < 0
    assert log_likelihoods(empty, F.lit(True)).count() == 0


def test_mix_meets_targets(spark, docs, empty):
    rows = [(i, "w " * (1 + i % 7), "abcd"[min(3, i % 9)], 0) for i in range(400)]
    got = mixing.mix(spark.createDataFrame(rows, SCHEMA)).collect()
    source = {r[0]: r[2] for r in rows}
    taken, targets = Counter(), {}
    for r in got:
        taken[source[r["doc_id"]]] += r["taken"]
        targets[source[r["doc_id"]]] = (r["target"], r["source_size"])
        assert r["taken"] <= 3 * r["size"]
    assert all(abs(taken[s] - t) < 1 and t <= 3 * size for s, (t, size) in targets.items())
    assert math.isclose(sum(t for t, _ in targets.values()), sum(r["size"] for r in got))
    assert mixing.mix(docs).count() == len(ROWS) and mixing.mix(empty).count() == 0
    assert set(mixing.mixed_documents(docs).columns) == set(docs.columns)


def test_secrets(docs, empty):
    # Made-up credentials.
    text = 'key_material = "Zx81kQpw77LmNv02"\npassword = key_material\ntoken: abc\nAPI-KEY x\napi_key=Q1w2E3r4T5'
    spans = {(text[s:e], secret_scan.KINDS[k]) for s, k, e in secret_scan.find_spans(text)}
    assert ("Zx81kQpw77LmNv02", "literal") in spans and ("api_key=Q1w2E3r4T5", "assign") in spans
    assert not any("abc" == x for x, _ in spans)
    assert secret_scan.find_spans('password = "your_password_here"')[0][1] == 0
    got = secret_scan.secret_spans(docs).collect()
    assert len(got) == len(ROWS) and not any(r["spans"] for r in got)
    assert secret_scan.secret_spans(empty).count() == 0


def test_secrets_with_escapes_of_any_length_and_in_many_parts():
    # Made-up credentials.
    random = np.random.default_rng(5)
    long = "".join(random.choice(list("ABCDEFGHabcdefgh0123456789"), 9000))
    escaped = r"Zx81\"kQpw77\/LmNv02"
    pieces = [f"p{i}Q{i * 7919 % 1000}z" for i in range(20)]
    joined = "part = " + " + ".join(f'"{x}"' for x in pieces) + "\nsigning_secret = part"
    for text, wanted in ((f'pwd = "{escaped}"', [escaped]), (f'credential = "{long}"', [long]), (f"private_key: {long}\n", [long]), (joined, pieces)):
        found = {text[s:e] for s, k, e in secret_scan.find_spans(text) if secret_scan.KINDS[k] == "literal"}
        assert found == set(wanted)


def test_secrets_are_literals_wherever_their_names_are_set():
    # Made-up credentials.
    key = "h7Gk29xQpL"
    cases = {
        "password = user.password": [], "secret_key = settings.SECRET_KEY": [], 'api_key = config.get("x")': [],
        f'pwd = k\nk = "{key}"': [key], f"--pwd={key}": [key], f'pwd_{"x" * 100} = "{key}"': [key],
        f'pwd = k\ncredential = "your_{key * 40}"\nk = other\nother = k': [],
        'pwd = base + "9Xk2llQ"\nbase = "zz81Kq"': ["9Xk2llQ", "zz81Kq"],
    }
    for text, wanted in cases.items():
        assert [text[s:e] for s, k, e in secret_scan.find_spans(text) if secret_scan.KINDS[k] == "literal"] == wanted


def test_shared_lines(docs, empty):
    got = by_id(line_dedup.drop_shared_lines(docs))
    assert got[1]["n_dropped"] == 0 and got[2]["text"] == "" and got[2]["n_dropped"] == 2
    assert got[3]["text"] == "new" and (got[5]["text"], got[5]["n_lines"]) == ("", 1)
    assert got[9]["n_dropped"] == 0 and got[None]["n_dropped"] == 0 and got[7]["text"] == LONG
    assert line_dedup.drop_shared_lines(docs).count() == len(ROWS) and line_dedup.drop_shared_lines(empty).count() == 0


def test_quality_rules(spark, docs, empty):
    random = np.random.default_rng(4)
    for _ in range(50):
        words = random.integers(0, 6, random.integers(0, 40)).astype(np.uint64)
        runs, marked = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4)), set()
        for i in range(len(words) - 4):
            if runs[tuple(words[i : i + 5])] > 1:
                marked.update(range(i, i + 5))
        assert quality_rules.repeated_words(words) == len(marked)
    got = by_id(quality_rules.judge(docs))
    assert got[1]["kept"] and got[9]["kept"] and not got[4]["kept"] and not got[5]["kept"]
    assert quality_rules.judge(docs).count() == len(ROWS) and quality_rules.judge(empty).count() == 0
    # A text with some symbols passes in a good host and fails in a bad one.
    odd, plain = " ".join(f"term{i}" for i in range(27)) + " # #", " ".join(f"term{i}" for i in range(30))
    rows = [(i, "# " * 20 if i % 2 else plain, "bad" if i % 2 else "good", 0) for i in range(60)] + [(100, odd, "bad", 0), (101, odd, "good", 0)]
    got = by_id(quality_rules.judge(spark.createDataFrame(rows, SCHEMA)))
    assert not got[100]["kept"] and got[101]["kept"]


def test_near_duplicates_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 4)  # so that buckets are cut
    random = np.random.default_rng(6)
    rows = []
    for group in range(12):
        base = [f"t{x}" for x in random.integers(0, 400, 60)]
        for _ in range(8):
            text = list(base)
            for at in random.integers(0, 60, random.integers(0, 6)):
                text[at] = f"n{random.integers(0, 10**6)}"
            rows.append((len(rows), " ".join(text), "s", 0))
    sets = {r[0]: set(zip(r[1].split(), r[1].split()[1:])) for r in rows}
    group = {i: i for i in sets}
    for _ in range(len(sets)):
        joined = {a: min(group[b] for b in sets if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])) for a in sets}
        if joined == group:
            break
        group = joined
    got = by_id(near_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA), words=2))
    assert {i: r["component_id"] for i, r in got.items()} == group


def test_near_duplicates_of_odd_rows(docs, empty):
    odd = near_dedup.near_duplicates(docs, words=2).collect()
    assert len(odd) == len(ROWS)
    assert {r["doc_id"] for r in odd if not r["kept"]} == {2, 3}
    assert near_dedup.near_duplicates(empty).count() == 0


def test_shards_are_even(docs, empty):
    got = sharding.assign_shards(docs, shards=4).collect()
    sizes = Counter(r["shard"] for r in got)
    assert len(got) == len(ROWS) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard in sizes:
        assert sorted(r["slot"] for r in got if r["shard"] == shard) == list(range(sizes[shard]))
    assert sharding.assign_shards(empty).count() == 0


def test_pairs_of_copies_share_a_shard(spark):
    pairs = spark.range(6000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.floor(F.col("id") / 2)).alias("text"))
    got = sharding.assign_shards(pairs)
    split = got.groupBy("text_crc32").agg(F.count_distinct("shard").alias("shards")).filter("shards > 1").count()
    assert split < 0.03 * 3000


def test_classifier_on_held_out_rows(spark, docs, empty):
    random = np.random.default_rng(7)
    plain = [f"common{i}" for i in range(200)]
    rows, labels = [], []
    for i in range(1200):  # made-up texts: every fifth has two words that only the labels tell to be bad
        words = list(random.choice(plain, 40)) + (["grumble", "snarlix"] if i % 5 == 0 else ["fine"])
        rows.append((i, " ".join(words), "s", 0))
        if i % 3:
            labels.append((i, int(i % 5 == 0), 1))
    got = by_id(quality_classifier.classify(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id bigint, toxic int, quality int")))
    held_out = [i for i in range(0, 1200, 3)]
    assert np.mean([got[i]["kept"] == (i % 5 != 0) for i in held_out]) > 0.97
    odd = quality_classifier.classify(docs).collect()
    assert len(odd) == len(ROWS) and all(r["kept"] == (r["abuse"] is not None) for r in odd if r["doc_id"] in (4, 5, 6, 9))
    assert quality_classifier.classify(empty).count() == 0


def test_classifier_with_hardly_any_labels(spark):
    random = np.random.default_rng(8)
    plain = [f"common{i}" for i in range(200)]
    # Made-up texts: every fifth is abusive.
    rows = [(i, " ".join([*random.choice(plain, 40), *(["idiot", "stupid", "pathetic"] if i % 5 == 0 else ["fine"])]), "s", 0) for i in range(600)]
    texts = spark.createDataFrame(rows, SCHEMA)
    for labels in ([(1, 0, 1)], [(10**6, 1, 0)]):  # one label, and one of no document here
        got = by_id(quality_classifier.classify(texts, spark.createDataFrame(labels, "doc_id bigint, toxic int, quality int")))
        assert np.mean([got[i]["kept"] == (i % 5 != 0) for i in got]) > 0.97


def test_questions_with_other_values(spark, docs, empty):
    items = [(1, "If a train covers 120 km in 3 hours and then 80 km in 2 hours, how far does it go"), (2, "tiny item of five words"), (3, None), (4, "")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    rows = [(1, "before " + items[0][1] + " after", "s", 0),
            (2, "If a train covers 450 km in 7 hours and then 90 km in 4 hours, how far does it go", "s", 0),
            (3, "If a train goes far it covers many towns and then turns back home again before night", "s", 0),
            (4, "here is a tiny item of five words indeed", "s", 0)]
    got = {(r["doc_id"], r["item_id"]): r["new_values"] for r in decontamination.find_questions(spark.createDataFrame(rows, SCHEMA), benchmark).collect()}
    assert got == {(1, 1): False, (2, 1): True, (4, 2): False}
    assert decontamination.find_questions(docs, benchmark).count() == 0
    assert decontamination.find_questions(empty, benchmark).count() == 0


def test_questions_with_words_put_in_or_left_out(spark):
    # Made-up questions.
    item = "after lunch Ann sold nine red kites at the old market and then walked home along the river because Ann wanted to rest"
    benchmark = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    texts = [item.replace("market and", "market square and"), item.replace("and then", "and"), item.replace("Ann", "Mary Jane"),
             item.replace("Ann", "Mary", 1).replace("Ann", "Tom"), "we saw nine red kites at the old market and then nothing else of note came up all day long"]
    docs = spark.createDataFrame([(i, f"so it went that {t} for a while", "s", 0) for i, t in enumerate(texts)], SCHEMA)
    got = {r["doc_id"]: r["matched"] for r in decontamination.find_questions(docs, benchmark).collect()}
    assert set(got) == {0, 1, 2} and got[0] == 23 and got[1] == 22 and got[2] == 23


def test_questions_at_every_place_and_full_of_values(spark):
    # Made-up questions: one with its eighth word changed, and exact copies of numbers and of a title.
    plain = "which of these small birds can also swim under cold water for more than one minute"
    items = [(1, plain), (2, "3 5 7 9 11 13 15 17 19 21"), (3, "The Long Road To Green Hill And Back Home Again"), (4, "War And Peace")]
    docs = [(i, "well " * i + plain.replace("also", "never"), "s", 0) for i in range(3)]
    docs += [(10, "go on with 3 5 7 9 11 13 15 17 19 21 please", "s", 0), (11, "go on with 4 5 6 9 12 13 16 17 20 21 please", "s", 0),
             (12, "she read The Long Road To Green Hill And Back Home Again today", "s", 0), (13, "she read War And Peace, then slept", "s", 0)]
    got = decontamination.find_questions(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == {(0, 1), (1, 1), (2, 1), (10, 2), (12, 3), (13, 4)}


def test_stages_judge_rows_with_missing_and_repeated_ids(spark, tmp_path):
    good, other = (" ".join(f"{w}{i}" for i in range(30)) for w in ("term", "word"))
    question = "which of these small birds can also swim under cold water for more than one minute"  # made up
    rows = [(None, good, "s", 0), (1, other, "s", 0), (1, "# " * 20, "s", 0), (1, other, "s", 0), (None, f"{good[:60]} {question}", "s", 0)]
    spark.createDataFrame([(1, question)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame(rows, SCHEMA)
    texts = lambda df: Counter(r["text"] for r in df.collect())
    assert texts(corpus_pipeline.keep_good(spark, docs, "")) == Counter({good: 1, other: 2, rows[4][1]: 1})
    assert texts(corpus_pipeline.keep_first_copies(spark, docs.filter("text not like '#%'"), "")) == Counter({good: 1, other: 1, rows[4][1]: 1})
    assert texts(corpus_pipeline.drop_benchmark(spark, docs, str(tmp_path))) == Counter({good: 1, other: 2, rows[2][1]: 1})


def test_token_counts_use_the_cache(spark, docs, empty, tmp_path):
    from tokenizers import Tokenizer

    path, cache = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), str(tmp_path / "counts")
    got = token_counts.count_tokens(docs, path, cache).collect()
    plain, texts = Tokenizer.from_file(path), {r[0]: r[1] or "" for r in ROWS}
    assert len(got) == len(ROWS)
    for r in got:
        assert r["n_tokens"] == len(plain.encode(texts[r["doc_id"]], add_special_tokens=False).ids)
        assert r["n_bytes"] == len(texts[r["doc_id"]].encode())
    stored = spark.read.parquet(cache).count()
    assert stored == len({re.sub(r"[\x20\x09-\x0D]+", " ", t).strip(" ") for t in texts.values()})
    assert token_counts.count_tokens(docs, path, cache).count() == len(ROWS)
    assert spark.read.parquet(cache).count() == stored  # nothing is encoded twice
    assert token_counts.count_tokens(empty, path, cache).count() == 0
    assert hashlib.file_digest(open(path, "rb"), "sha256").hexdigest() == token_counts.tokenizer_version(path)
