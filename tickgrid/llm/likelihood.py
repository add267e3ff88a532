"""Log-likelihood of documents under a gated recurrent language model of the corpus.

Words are counted over all training documents.  Frequent words and classes of other
words are the symbols of the model; a word's share of its class comes from the counts.
Every partition trains its own copy of the model on all of its documents, and the
copies are averaged.  Whole documents are then scored, with a unigram score beside it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgrid.llm.gated_model import GatedModel, Lanes, Shape, Trainer
from tickgrid.llm.textscan import LOWER, Scan, scan, slices
from tickgrid.session import shared_dir

# Hash that stands for the end of a text.
END = np.uint64(1)
# Words with at least this share of all tokens are sent to every task: at most 1,048,576 of them, 12 MB.
FREQUENT_SHARE = 2.0**-20
# Symbols held at once while training or scoring, and parameters per row while copies are averaged.
CHUNK = 2_000_000
BLOCK = 4096


def tokens(found: Scan, others: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token hashes with an end after each text, the class of each by its last byte, and the bounds of texts."""
    first = found.first + np.arange(len(found.first))
    words = np.full(int(first[-1]), END, dtype=np.uint64)
    kinds = np.zeros(len(words), dtype=np.int8)
    at = np.arange(len(found.hashes)) + found.rows()
    words[at] = found.hashes
    kinds[at] = LOWER[found.data[found.ends - 1]] % others
    return words, kinds, first


def _count(others: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def merged():
            words, kinds, n = (np.concatenate(x) for x in zip(*held))
            words, first, place = np.unique(words, return_index=True, return_inverse=True)
            return words, kinds[first], np.bincount(place, n).astype(np.int64)

        def flushed():
            words, kinds, n = merged()
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(kinds), pa.array(n)], ["word", "kind", "n"])

        for batch in slices(batches):
            words, kinds, _ = tokens(scan(batch.column("text")), others)
            words, first, n = np.unique(words, return_index=True, return_counts=True)
            held.append((words, kinds[first], n))
            if len(held) >= 8:
                held = [merged()]
                if len(held[0][0]) > 2_000_000:
                    yield flushed()
                    held = []
        if held:
            yield flushed()

    return count


class Lexicon:
    """What tasks need to know of the counts: frequent words with counts and symbols, and the weight of each other class."""

    def __init__(self, words: np.ndarray, kinds: np.ndarray, counts: np.ndarray, class_weights: np.ndarray, shape: Shape):
        self.shape = shape
        by_count = np.lexsort((words, -counts))[: shape.words]
        order = np.argsort(words)
        self.words, self.counts = words[order], counts[order]
        symbols = shape.words + kinds.astype(np.int16)
        symbols[by_count] = np.arange(len(by_count))
        self.symbols = symbols[order]
        # Each class also has one unseen word.  Words that are symbols themselves leave their class.
        left = class_weights - np.bincount(kinds[by_count], counts[by_count] + 1, minlength=shape.other_classes)
        self.class_weights = np.maximum(left, 0) + 1.0
        self.frequencies = np.concatenate((np.bincount(np.arange(len(by_count)), counts[by_count], minlength=shape.words), self.class_weights))
        at = np.flatnonzero(self.words == END)
        self.end = int(self.symbols[at[0]]) if len(at) else shape.words

    def look_up(self, words: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of tokens, and the counts of frequent words; -1 for others."""
        if not len(self.words):
            return self.shape.words + kinds.astype(np.int16), np.full(len(words), -1, np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        known = self.words[at] == words
        return np.where(known, self.symbols[at], self.shape.words + kinds.astype(np.int16)), np.where(known, self.counts[at], -1)


def _chunks(batches: Iterator[pa.RecordBatch], lexicon: Lexicon):
    """Tokens of several slices together, so that many lanes stay full."""
    held, size = [], 0
    for batch in slices(batches):
        words, kinds, first = tokens(scan(batch.column("text")), lexicon.shape.other_classes)
        held.append((batch, words, first, *lexicon.look_up(words, kinds)))
        size += len(words)
        if size >= CHUNK:
            yield held
            held, size = [], 0
    if held:
        yield held


def _lanes(held: list[tuple], end: int, **layout) -> Lanes:
    sizes = np.concatenate([np.diff(x[2]) for x in held])
    return Lanes(np.concatenate([x[3] for x in held]), np.concatenate(([0], np.cumsum(sizes))), end, **layout)


def train_model(docs: DataFrame, lexicon: Lexicon) -> GatedModel:
    """One pass of truncated backpropagation over all rows, a model copy per partition, then their mean by tokens."""
    start = GatedModel.start(lexicon.shape, lexicon.end, lexicon.frequencies)
    sent = docs.sparkSession.sparkContext.broadcast((lexicon, start.flat))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, flat = sent.value
        trainer, n, mark = Trainer(GatedModel(lexicon.shape, lexicon.end, flat.copy())), 0, 0
        for held in _chunks(batches, lexicon):
            lanes = _lanes(held, lexicon.end, per_lane=8000, longest_first=False)  # fewer lanes take more steps
            mark = mark or int(held[0][1][0])
            n += int(lanes.sizes.sum())
            trainer.train(lanes)
        if n:
            flat = trainer.model.flat
            parts = [(flat[at : at + BLOCK].astype(np.float64) * n).tolist() for at in range(0, len(flat), BLOCK)]
            yield pa.RecordBatch.from_arrays([pa.array([mark % 64] * len(parts), pa.int32()), pa.array(range(len(parts)), pa.int32()),
                                              pa.array([n] * len(parts), pa.int64()), pa.array(parts, pa.list_(pa.float64()))], ["part", "block", "n", "sums"])

    def add(table: pa.Table) -> pa.Table:
        sums = np.sum(np.stack(table["sums"].to_numpy()), axis=0)
        return table.slice(0, 1).select(["part", "block"]).append_column("n", pa.array([int(np.sum(table["n"].to_numpy()))], pa.int64())).append_column(
            "sums", pa.array([sums.tolist()], pa.list_(pa.float64())))

    kinds = "part int, block int, n bigint, sums array<double>"
    copies = docs.select("text").mapInArrow(train, kinds).groupBy("part", "block").applyInArrow(add, kinds)
    blocks = copies.groupBy("block").applyInArrow(add, kinds).orderBy("block").collect()  # one row per block of parameters
    if not blocks:
        return start
    return GatedModel(lexicon.shape, lexicon.end, np.concatenate([np.array(b["sums"]) / b["n"] for b in blocks]).astype(np.float32))


def log_likelihoods(docs: DataFrame, training: Column, shape: Shape = Shape()) -> DataFrame:
    """Score the whole text of every row of ``docs`` (doc_id, text), learning from rows where ``training`` is true.

    Words are in lower case (A-Z) and each text has an end token.  Returns doc_id,
    training, n_tokens, n_known (tokens seen in training), train_tokens, base_score and
    score, one row per input row.  ``base_score`` is the unigram score with one added to
    each count; ``score`` the model's log10 probability.  Null texts are empty: one end
    token.  Without training rows both stay defined, with all counts 0.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    rows = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))
    counts = (rows.filter("training").select("text").mapInArrow(_count(shape.other_classes), "word bigint, kind tinyint, n bigint")
              .groupBy("word").agg(F.first("kind").alias("kind"), F.sum("n").alias("n")).checkpoint())
    weights = counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()  # one row per class
    n_all, n_words = sum(r["n"] for r in weights), sum(r["words"] for r in weights)
    class_weights = np.bincount([r["kind"] for r in weights], [r["n"] + r["words"] for r in weights], minlength=shape.other_classes)
    frequent = n_all * FREQUENT_SHARE
    common = counts.filter(F.col("n") >= frequent).toArrow()
    lexicon = Lexicon(common["word"].to_numpy().view(np.uint64), common["kind"].to_numpy().astype(np.int64), common["n"].to_numpy(), class_weights, shape)
    model = train_model(rows.filter("training"), lexicon)
    sent = spark.sparkContext.broadcast((lexicon, model.flat))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, flat = sent.value
        model = GatedModel(lexicon.shape, lexicon.end, flat)
        shares = np.concatenate((np.zeros(lexicon.shape.words), np.log10(lexicon.class_weights)))
        for held in _chunks(batches, lexicon):
            scores, at = _lanes(held, lexicon.end).scores(model) / np.log(10), 0
            for batch, words, first, symbols, counts in held:
                size = len(first) - 1
                logs = np.log10(np.maximum(counts, 0) + 1.0)
                within = np.where(symbols >= lexicon.shape.words, logs, 0.0) - shares[symbols]  # other words: their share of the class
                rare = counts < 0
                offsets = np.concatenate(([0], np.cumsum(rare)))[first]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("training"), pa.array(np.diff(first)), pa.array(np.add.reduceat((counts > 0).astype(np.int64), first[:-1])),
                     pa.array(np.add.reduceat(logs, first[:-1])), pa.array(scores[at : at + size] + np.add.reduceat(within, first[:-1])),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(words[rare].view(np.int64)))],
                    ["doc_id", "training", "n_tokens", "n_known", "logs", "score", "rare"])
                at += size

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = (rows.mapInArrow(score, f"doc_id {kind}, training boolean, n_tokens bigint, n_known bigint, logs double, score double, rare array<bigint>")
              .checkpoint().withColumn("row", F.monotonically_increasing_id()))
    # Counts of the other words are joined word by word.
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts.filter(F.col("n") < frequent).select("word", "n"), "word")
            .groupBy(F.col("row").alias("of")).agg(F.sum(F.log10(F.col("n") + 1)).alias("more_logs"), F.count("*").alias("more_known")))
    more = F.coalesce("more_logs", F.lit(0.0))
    return (scored.drop("rare").join(rare, F.col("row") == F.col("of"), "left")
            .select("doc_id", "training", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"), F.lit(n_all).cast("long").alias("train_tokens"),
                    (F.col("logs") + more - F.col("n_tokens") * F.log10(F.lit(float(n_all + n_words + 1)))).alias("base_score"), (F.col("score") + more).alias("score")))
