"""Tell good documents from bad ones with weak labels.

Simple labellers look at a text and vote, and labels given to some documents vote too.
All overlap and err, so expectation-maximisation estimates from their agreement how often
each is right, and how likely a text is bad given all votes.  These likelihoods then train a linear
scorer on hashed words and word beginnings, which decides on every document.  There is one such model for
abusive texts and one for junk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgrid.llm.components import stored
from tickgrid.llm.running import uniform
from tickgrid.llm.textscan import SPACE, Scan, bare, opening, scan, slices
from tickgrid.session import shared_dir

# Common insults: for the mind and for the worth of a person, as nouns and as adjectives.
INSULTS = (
    ("idiot", "idiots", "moron", "morons", "imbecile", "dumbass", "fool"),
    ("loser", "losers", "clown", "clowns", "scum", "trash", "bastard", "asshole", "jerk"),
    ("stupid", "dumb", "braindead", "retarded"),
    ("pathetic", "worthless", "disgusting", "useless", "filthy"),
)

FEATURES = 1 << 18
# Rows that train a scorer, and how many of them have to hold a feature before it counts.
SAMPLE_ROWS = 20_000
LEAST_ROWS = 3
# Features that a scorer may use.
STRONGEST = 1 << 13


def _hashes(words: tuple[str, ...]) -> np.ndarray:
    return np.sort(scan(pa.array([" ".join(words)])).hashes)


def _bytes(chars: str) -> np.ndarray:
    return np.isin(np.arange(256), list(chars.encode()))


FORMS = (bare, opening(4), opening(5))


def votes(found: Scan) -> dict[str, np.ndarray]:
    """Votes of each model's labellers, one bit each, packed into a number per text."""
    rows, n = found.rows(), np.maximum(found.n_words, 1)
    size = len(found.offsets) - 1

    def holds(words: tuple[str, ...]) -> np.ndarray:
        return np.bincount(rows[np.isin(found.forms[0], _hashes(words))], minlength=size) > 0

    letters = found.count_bytes(_bytes("abcdefghijklmnopqrstuvwxyz"))
    capitals = found.count_bytes(_bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    marks = found.count_bytes(_bytes("#*$%&|<>!"))
    solid = found.count_bytes(~SPACE)
    labellers = {
        "abuse": tuple(map(holds, INSULTS)),
        "junk": (marks > 0.25 * n, marks > 0.06 * solid, (capitals > letters) | (found.count_bytes(_bytes("|#*$%&<>")) > 0.2 * n), letters + capitals < 0.55 * solid,
                 found.repeats() > 0.2 * n),
    }
    return {name: sum(vote.astype(np.int64) << k for k, vote in enumerate(each)) for name, each in labellers.items()}


LABELLERS = {"abuse": 4, "junk": 5}


def expect_bad(patterns: np.ndarray, counts: np.ndarray, labellers: int, rounds: int = 100) -> np.ndarray:
    """Likelihood that a text is bad for each vote pattern, by expectation-maximisation.

    A pattern has one bit per labeller, and above them a given label: 0 none, 1 good,
    2 bad.  Votes are taken as independent given the truth.  Each labeller starts out as
    right in most cases, and ends with its own rates of true and false alarms.
    """
    label = patterns >> labellers
    votes = np.column_stack(((patterns[:, None] >> np.arange(labellers)) & 1, label == 2))
    cast = np.column_stack((np.ones((len(patterns), labellers), bool), label > 0))
    bad, hit, alarm = 0.1, np.full(labellers + 1, 0.8), np.full(labellers + 1, 0.02)
    hit[-1], alarm[-1] = 0.95, 0.01
    for _ in range(rounds):
        yes = bad * np.prod(np.where(cast, np.where(votes, hit, 1 - hit), 1.0), axis=1)
        no = (1 - bad) * np.prod(np.where(cast, np.where(votes, alarm, 1 - alarm), 1.0), axis=1)
        belief = yes / (yes + no)
        weight, other = (belief * counts)[:, None] * cast, ((1 - belief) * counts)[:, None] * cast
        bad = np.clip((belief * counts).sum() / counts.sum(), 1e-4, 0.5)
        hit = np.clip(((weight * votes).sum(axis=0) + 0.8) / (weight.sum(axis=0) + 1), 0.01, 0.999)
        alarm = np.clip(((other * votes).sum(axis=0) + 0.01) / (other.sum(axis=0) + 1), 1e-4, 0.5)
        hit[-1], alarm[-1] = max(hit[-1], 0.9), min(alarm[-1], 0.05)  # given labels are mostly right
    return belief


def features(found: Scan, given: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each text, with the text's row: hashed words, word forms and votes."""
    rows = found.rows() * FEATURES + 64
    hashed = [rows + ((h + np.uint64(k)) % np.uint64(FEATURES - 64)).astype(np.int64) for k, h in enumerate((found.hashes, *found.forms))]
    cast = [np.flatnonzero(given[name] >> k & 1) * FEATURES + 8 * at + k for at, name in enumerate(given) for k in range(LABELLERS[name])]
    pairs = np.unique(np.concatenate((*hashed, *cast)))
    return pairs // FEATURES, pairs % FEATURES


def leanings(in_bad: np.ndarray, in_all: np.ndarray, bad: float, n: int) -> np.ndarray:
    """How much more often bad texts hold each feature than good ones, or less often, beyond two standard errors.

    Rare words without a clear side have no say, nor have those in fewer than ``LEAST_ROWS`` texts.  Only the
    ``STRONGEST`` features keep theirs, so that a training row has a bounded size however long its text.
    """
    in_good = np.maximum(in_all - in_bad, 0)
    lean = np.log((in_bad + 1) / (bad + 2)) - np.log((in_good + 1) / (n - bad + 2))
    lean = np.maximum(np.abs(lean) - 2 * np.sqrt(1 / (in_bad + 1) + 1 / (in_good + 1)), 0)
    lean[in_all < LEAST_ROWS] = 0
    lean[np.argsort(-lean, kind="stable")[STRONGEST:]] = 0
    return lean


def fit_scorer(rows: np.ndarray, columns: np.ndarray, labels: np.ndarray, lean: np.ndarray, passes: int = 30, batch: int = 256, rate: float = 1.0) -> tuple[np.ndarray, float]:
    """Logistic regression on presence features, which count by their ``lean``, with soft labels: weights and bias."""
    weights, n, bad = np.zeros(FEATURES), len(labels), labels.sum()
    bias = float(np.log((bad + 0.5) / (n - bad + 0.5)))
    keep = lean[columns] > 0
    rows, columns = rows[keep], columns[keep]
    first = np.searchsorted(rows, np.arange(n + 1))
    random = np.random.default_rng(3)
    for _ in range(passes):
        for at in random.permutation(np.arange(0, n, batch)):
            to = min(at + batch, n)
            own, held = rows[first[at] : first[to]] - at, columns[first[at] : first[to]]
            miss = 1 / (1 + np.exp(-(np.bincount(own, weights[held], minlength=to - at) + bias))) - labels[at:to]
            weights -= rate * (np.bincount(held, miss[own], minlength=FEATURES) / (to - at) * lean * lean + 1e-4 * weights)
            bias -= rate * float(miss.mean())
    return weights, bias


def classify(docs: DataFrame, labels: DataFrame | None = None, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Judge every row of ``docs`` (doc_id, text): doc_id, abuse, junk (likelihoods) and kept.

    ``labels`` (doc_id, toxic, quality; 0 or 1) may cover any part of the rows.  A row is
    kept if both likelihoods are under one half.  Votes are counted over all rows; the
    scorers learn from up to about ``sample_rows`` rows, labelled ones before others,
    chosen by their doc_id.  Rows stay one to one.  Texts without words, or null, have no
    likelihoods and are not kept.  Rows without a doc_id are judged but never train.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    names, docs = list(LABELLERS), docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    if labels is None:
        labels = spark.createDataFrame([], f"doc_id {kind}, toxic int, quality int")
    labels = labels.filter("doc_id is not null").groupBy(F.col("doc_id").alias("label_id")).agg(
        F.coalesce(1 + F.max("toxic"), F.lit(0)).cast("long").alias("abuse_label"), F.coalesce(2 - F.min("quality"), F.lit(0)).cast("long").alias("junk_label"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = votes(scan(batch.column("text"), forms=FORMS[:1]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(found[x]) for x in names)], ["doc_id", *names])

    def with_label(name: str):
        return (F.col(name) + F.coalesce(f"{name}_label", F.lit(0)) * (1 << LABELLERS[name])).alias(name)

    voted = docs.filter(F.length(F.trim("text")) > 0).mapInArrow(vote, f"doc_id {kind}, " + ", ".join(f"{x} bigint" for x in names))
    patterns = (voted.join(labels, F.col("doc_id") == F.col("label_id"), "left").select(*map(with_label, names))
                .groupBy(*names).agg(F.count("*").alias("n")).toArrow())  # at most one row per pattern of votes
    total = int(np.sum(patterns["n"].to_numpy())) if patterns.num_rows else 0
    beliefs = {}
    for name in names:
        counts = np.bincount(patterns[name].to_numpy(), patterns["n"].to_numpy(), minlength=3 << LABELLERS[name]) if total else np.ones(3 << LABELLERS[name])
        beliefs[name] = expect_bad(np.arange(len(counts)), counts, LABELLERS[name])

    # Labelled documents come first; others fill the sample, with the likelihoods that their votes give.
    abuse, junk = (patterns[x].to_numpy() >> LABELLERS[x] for x in names)
    labelled = int(patterns["n"].to_numpy()[(abuse > 0) | (junk > 0)].sum()) if total else 0
    odds = F.when(F.col("abuse_label") + F.col("junk_label") > 0, sample_rows / max(labelled, 1)).otherwise(max(sample_rows - labelled, 0) / max(total - labelled, 1))
    # Training rows are few by construction, so that sending their ids to every task is safe.
    chosen = (docs.filter("doc_id is not null").select(F.col("doc_id").alias("label_id")).distinct().join(labels, "label_id", "left")
              .fillna(0, [f"{x}_label" for x in names]).filter(uniform("label_id", F.lit(8)) < odds))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = scan(batch.column("text"), forms=FORMS)
            given = votes(found)
            rows, columns = features(found, given)
            first = np.searchsorted(rows, np.arange(len(batch) + 1))
            known = (beliefs[x][given[x] + (batch.column(f"{x}_label").to_numpy() << LABELLERS[x])] for x in names)
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(columns, pa.int32())), *map(pa.array, known)], ["columns", *names])

    # The features of whole texts stay in Spark.  Sums by feature, at most one row each, tell which ones matter.
    fields = "columns array<int>, " + ", ".join(f"{x} double" for x in names)
    sample = stored(docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("label_id")).select("text", *(f"{x}_label" for x in names)).mapInArrow(learn, fields))
    totals = [F.count("*").alias("texts"), *(F.sum(x).alias(x) for x in names)]
    by_feature = sample.select(F.explode("columns").alias("feature"), *names).groupBy("feature").agg(*totals).toArrow()
    whole = sample.agg(*totals).first()
    held = {x: np.bincount(by_feature["feature"].to_numpy(), by_feature[x].to_numpy(), minlength=FEATURES) for x in ("texts", *names)}
    leans = [leanings(held[x], held["texts"], whole[x] or 0.0, whole["texts"]) for x in names]
    useful = np.any(np.array(leans) > 0, axis=0)

    def trim(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("columns")
            columns, keep = lists.flatten().to_numpy(), useful[lists.flatten().to_numpy()]
            ends = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))))
            first = np.concatenate(([0], np.cumsum(keep)))[ends]
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(columns[keep], pa.int32())),
                                              *map(batch.column, names)], ["columns", *names])

    sample = sample.mapInArrow(trim, fields).toArrow()
    lists = sample["columns"].combine_chunks()
    rows, columns = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False)), lists.flatten().to_numpy()
    sent = spark.sparkContext.broadcast([fit_scorer(rows, columns, sample[x].to_numpy(), lean) for x, lean in zip(names, leans)])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = scan(batch.column("text"), forms=FORMS)
            rows, columns = features(found, votes(found))
            blank = found.n_words == 0
            out = [pa.array(1 / (1 + np.exp(-(np.bincount(rows, weights[columns], minlength=len(batch)) + bias))), mask=blank) for weights, bias in sent.value]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *out], ["doc_id", *names])

    good = F.coalesce((F.col("abuse") < 0.5) & (F.col("junk") < 0.5), F.lit(False))
    return docs.mapInArrow(score, f"doc_id {kind}, abuse double, junk double").withColumn("kept", good)
