"""Quality rules for documents, judged together with the host that serves them.

Every text is measured and checked against rules.  Failures are summed by host, and
each host's failure rate is drawn towards the rate of all hosts by a beta prior fitted
to them, so that a host with few documents is not condemned by one.  In a host with
too high a rate, documents have to meet the strict form of the rules.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgrid.llm.textscan import ASCII_WHITE, SPACE, scan, slices

SYMBOLS = "#*$%&|<>"
WINDOW = 5

_SYMBOL_BYTES = np.isin(np.arange(256), list(SYMBOLS.encode()))
_CAPITALS = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_SMALL = (np.arange(256) >= 97) & (np.arange(256) <= 122)
_WORD_STARTS = ~SPACE & ((np.arange(256) & 0xC0) != 0x80)

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_small", "n_stutters")


def repeated_words(words: np.ndarray, size: int = WINDOW) -> int:
    """Words inside windows of ``size`` words that a text holds twice or more; ``words`` are word hashes."""
    n = len(words) - size + 1
    if n < 2:
        return 0
    mixed = words[:n].copy()
    for k in range(1, size):
        mixed = mixed * np.uint64(0x100000001B3) + words[k : k + n]
    mixed.sort()
    if not (mixed[1:] == mixed[:-1]).any():
        return 0
    ids = np.unique(words, return_inverse=True)[1].astype(np.int64)
    windows = ids[:n]
    for k in range(1, size):  # number the windows of k + 1 words from those of k words: exact, without hashing
        windows = np.unique(windows * (len(words) + 1) + ids[k : k + n], return_inverse=True)[1]
    again = np.bincount(windows)[windows] > 1
    if not again.any():
        return 0
    marks = np.zeros(len(words) + 1, dtype=np.int64)
    marks[:n] += again
    marks[size : size + n] -= again[: len(words) + 1 - size]
    return int(np.count_nonzero(np.cumsum(marks)[:-1]))


def repeated_lines(text: str) -> int:
    """Lines holding a word that equal an earlier line."""
    lines = [x for x in text.split("\n") if x.strip(ASCII_WHITE)]
    return len(lines) - len(set(lines))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts = batch.column("text")
        words = scan(texts, lower=False)
        columns = [words.n_words, words.count_bytes(_WORD_STARTS), words.count_bytes(_SYMBOL_BYTES),
                   np.array([repeated_lines(t) if t else 0 for t in texts.to_pylist()], np.int64),
                   np.array([repeated_words(words.hashes[a:b]) for a, b in zip(words.first[:-1], words.first[1:])], np.int64),
                   words.count_bytes(_CAPITALS), words.count_bytes(_SMALL), words.repeats()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("host"), *(pa.array(c, pa.int64()) for c in columns)],
                                         ["doc_id", "host", *MEASURES])


def measure(docs: DataFrame, host: str = "source") -> DataFrame:
    """Text measures of every row: doc_id, host, and the columns of :data:`MEASURES`."""
    kinds = {c: docs.schema[c].dataType.simpleString() for c in ("doc_id", host)}
    return docs.select("doc_id", F.col(host).alias("host"), "text").mapInArrow(
        _measure, f"doc_id {kinds['doc_id']}, host {kinds[host]}, " + ", ".join(f"{c} bigint" for c in MEASURES))


def judge(docs: DataFrame, host: str = "source", most_failures: float = 0.5) -> DataFrame:
    """Keep or reject every row of ``docs`` (doc_id, text and a host column).

    A document fails outright with under 10 words, or with over 20% of its words in
    repeated windows (``base_failed``).  It also fails with over one symbol in ten words,
    mostly capital letters, over 30% of words equal to the one before, or many repeated
    lines.  Hosts whose shrunken
    failure rate is above ``most_failures`` hold documents to half of these limits.

    Returns the measures, base_failed, failed, host_rate and kept, one row per input
    row.  Null texts have no words and fail.  Rows without a host form one host.
    """
    w = F.col("n_words")

    def breaks(part: float):
        return ((F.col("n_symbols") > 0.1 * part * w) | (F.col("n_capitals") > part * (F.col("n_capitals") + F.col("n_small")) * 0.6)
                | (F.col("n_stutters") > 0.3 * part * w)
                | (F.col("n_dup_lines") > 3) & (F.col("n_repeat_words") > 0.2 * part * w))

    base = (w < 10) | (100 * F.col("n_repeat_words") > 20 * w)
    rows = measure(docs, host).withColumns({"base_failed": base, "failed": base | breaks(1.0), "strictly_failed": base | breaks(0.5)})
    hosts = rows.groupBy("host").agg(F.count("*").alias("n"), F.count_if("failed").alias("bad"))
    # Beta prior by moments over hosts: mean rate, and how far rates spread beyond chance.
    rate = F.col("bad") / F.col("n")
    prior = hosts.agg((F.sum("bad") / F.sum("n")).alias("mean"), F.var_samp(rate).alias("spread"), F.avg(1 / F.col("n")).alias("per_row"))
    chance = F.col("mean") * (1 - F.col("mean"))
    beyond = F.greatest(F.coalesce("spread", F.lit(0.0)) - chance * F.col("per_row"), F.lit(1e-6))
    prior = prior.select("mean", F.greatest(F.least(chance / beyond - 1, F.lit(1000.0)), F.lit(2.0)).alias("weight"))
    rates = hosts.crossJoin(F.broadcast(prior)).select(
        F.col("host").alias("judged_host"), ((F.col("bad") + F.col("mean") * F.col("weight")) / (F.col("n") + F.col("weight"))).alias("host_rate"))
    kept = ~F.when(F.col("host_rate") > most_failures, F.col("strictly_failed")).otherwise(F.col("failed"))
    return (rows.join(rates, F.col("host").eqNullSafe(F.col("judged_host")), "left")
            .select("doc_id", *MEASURES, "base_failed", "failed", "host_rate", kept.alias("kept")))
