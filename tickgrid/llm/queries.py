"""The operators of this subpackage applied to a folder of tables.

Every function takes ``(spark, folder)`` and covers the whole ``documents`` table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgrid.llm.alignment import align
from tickgrid.llm.bpe import encode
from tickgrid.llm.decontamination import find_questions
from tickgrid.llm.likelihood import log_likelihoods
from tickgrid.llm.line_dedup import drop_shared_lines
from tickgrid.llm.mixing import mix
from tickgrid.llm.near_dedup import near_duplicates
from tickgrid.llm.quality_classifier import classify
from tickgrid.llm.quality_rules import judge
from tickgrid.llm.secret_scan import secret_spans
from tickgrid.llm.sharding import assign_shards
from tickgrid.llm.token_counts import count_tokens
from tickgrid.session import job_dir

TOKENIZER = "word_bpe_49k.json"
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
TOKEN_LIMIT = 2048


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document, by a recurrent model and by word counts; one document in seven is held out."""
    seventh = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7))
    scored = log_likelihoods(_documents(spark, folder), seventh != 2)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix with source weights 5, 2 and 1 takes of every document, and when in training."""
    return mix(_documents(spark, folder)).withColumn("position", F.try_element_at("passes", F.lit(1))["position"]).drop("passes")


def _joined_spans(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start_at"].cast("string"), s["end_at"].cast("string"))), ",")


def _of_kind(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of likely secrets in every document, with counts and a digest of those found by plain patterns."""
    found = secret_spans(_documents(spark, folder))
    counts = [_of_kind(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    plain = F.filter("spans", lambda s: s["kind"] != "literal")
    return found.select("doc_id", *counts, F.sha2(_joined_spans(plain), 256).alias("base_sha256"), _joined_spans(F.col("spans")).alias("spans"))


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that every document loses because an earlier one has them, with a digest of what stays."""
    return drop_shared_lines(_documents(spark, folder)).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and whether quality rules, read with its source's record, keep it."""
    return judge(_documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed", "host_rate")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80% of their two-word shingles."""
    return near_duplicates(_documents(spark, folder), words=2)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """24 shards of equally many documents, with equal texts kept together where room allows."""
    return assign_shards(_documents(spark, folder)).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihood that a document is abusive or junk, learnt from weak votes and the given labels."""
    return classify(_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark question, also with other values, with the question."""
    return find_questions(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document; the table of stored counts starts out empty, so each call encodes all contents."""
    counts = count_tokens(_documents(spark, folder), _tokenizer(TOKENIZER), job_dir(spark, "token-counts", uuid.uuid4().hex))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's token ids, and a digest of the text that they decode to."""
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encode(_documents(spark, folder), _tokenizer(TOKENIZER)).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common their links are in all documents."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return align(_documents(spark, folder), _tokenizer(BYTE_LEVEL_TOKENIZER), _tokenizer(PIECE_TOKENIZER), digest).withColumnRenamed("groups", "groups_sha256")
