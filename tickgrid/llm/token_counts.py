"""Count tokens of texts once per distinct content, through a stored table of counts.

Content is keyed by its digest after folding ASCII white space, and each count by
that digest and the digest of the tokenizer's file.  Only contents without a stored
count are encoded, one row of each, and their counts are appended to the table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgrid.llm.textscan import slices

CACHE_SCHEMA = "content string, tokenizer string, n_tokens bigint"
# Words remembered by each Python worker before it starts afresh; about 100 MB.
REMEMBERED_WORDS = 600_000


def tokenizer_version(path: str) -> str:
    """Digest of the tokenizer's file."""
    with open(path, "rb") as f:
        return hashlib.file_digest(f, "sha256").hexdigest()


@lru_cache(maxsize=4)
def _load(path: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def word_counter(path: str):
    """A function giving the token counts of texts, remembering those of words.

    The tokenizer splits at white space before it merges characters, so a text's
    count is the sum over its white-space separated words.
    """
    tokenizer = _load(path)
    known: dict[bytes, int] = {}

    def count(texts: list[str]) -> list[int]:
        words = [t.encode().split() for t in texts]  # bytes split at ASCII white space only
        new = list({w for ws in words for w in ws if w not in known})
        if len(known) + len(new) > REMEMBERED_WORDS:
            known.clear()
            new = list({w for ws in words for w in ws})
        for at in range(0, len(new), 50_000):
            part = new[at : at + 50_000]
            known.update(zip(part, (len(e) for e in tokenizer.encode_batch_fast([w.decode() for w in part], add_special_tokens=False))))
        return [sum(map(known.__getitem__, ws)) for ws in words]

    return count


def read_cache(spark: SparkSession, path: str) -> DataFrame:
    """Stored counts, one row per content and tokenizer; empty where nothing is stored yet."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], CACHE_SCHEMA)
    return spark.read.schema(CACHE_SCHEMA).parquet(path).groupBy("content", "tokenizer").agg(F.first("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """Token counts of ``docs`` (doc_id, text), one row per input row: doc_id, n_bytes, n_tokens.

    Null texts count as empty and have 0 tokens.  New counts are appended to the
    table at ``cache_path``, a folder that all executors reach.  Texts are encoded
    whole, without begin or end tokens.  ``tokenizer_path`` names a file that every
    Python process can open and whose tokenizer splits words at white space.
    """
    spark = docs.sparkSession
    version = tokenizer_version(tokenizer_path)
    text = F.coalesce("text", F.lit(""))
    folded = F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " "))
    keyed = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(folded, 256).alias("content"))
    stored = read_cache(spark, cache_path).filter(F.col("tokenizer") == version).select("content", "n_tokens")
    # One row of each content without a count; a repeated or null doc_id is settled by the content again below.
    misses = (keyed.groupBy("content").agg(F.min("doc_id").alias("miss_id"))
              .join(stored, "content", "left_anti").select("miss_id"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = word_counter(tokenizer_path)
        for batch in slices(batches, most=4 << 20):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("content"), pa.array(count(texts), pa.int64())], ["content", "n_tokens"])

    chosen = docs.select("doc_id", "text").join(misses, F.col("doc_id").eqNullSafe(F.col("miss_id")), "left_semi")
    encoded = (chosen.select(F.sha2(folded, 256).alias("content"), "text").mapInArrow(encode, "content string, n_tokens bigint")
               .select("content", F.lit(version).alias("tokenizer"), "n_tokens"))
    encoded.dropDuplicates(["content"]).write.mode("append").parquet(cache_path)
    counts = read_cache(spark, cache_path).filter(F.col("tokenizer") == version).select("content", "n_tokens")
    return keyed.join(counts, "content", "left").select("doc_id", "n_bytes", "n_tokens")
