"""Prepare a document collection for training: filter, deduplicate, decontaminate, mix and shard.

``STAGES`` lists the steps in order.  Each takes (spark, docs, folder) and returns a
DataFrame that is written as Parquet and read again as the next step's ``docs``.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgrid.llm.components import stored
from tickgrid.llm.decontamination import find_questions
from tickgrid.llm.mixing import mixed_documents
from tickgrid.llm.near_dedup import near_duplicates
from tickgrid.llm.quality_rules import judge
from tickgrid.llm.sharding import assign_shards
from tickgrid.session import job_dir


def _row(docs: DataFrame) -> str:
    """A column name that ``docs`` doesn't have."""
    name = "_row"
    while name in docs.columns:
        name += "_"
    return name


def _numbered(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, DataFrame, str]:
    """``docs`` with a number for each row, the same with that number as doc_id, and the number's column.

    A doc_id may be missing or repeated, so that verdicts are joined by row.  Rows of stored
    documents are numbered by a hash of their file and place in it: of a billion rows, one in
    ten billion shares its number.  Other rows are stored with a number first.
    """
    row = _row(docs)
    try:
        rows = docs.withColumn(row, F.xxhash64("_metadata.file_path", "_metadata.row_index"))
    except AnalysisException:
        path = job_dir(spark, "numbered", uuid.uuid4().hex)
        docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
        rows = spark.read.parquet(path)
    return rows, rows.withColumn("doc_id", F.col(row)).drop(row), row


def _only(rows: DataFrame, numbers: DataFrame, row: str, how: str = "left_semi") -> DataFrame:
    """Rows with, or without, a number in ``numbers``; stored, these have a known size and are sent to the texts if small."""
    return rows.join(stored(numbers.select(F.col(numbers.columns[0]).alias(row))), row, how).drop(row)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep.  Null and empty texts go; rows without a doc_id are judged like others."""
    rows, by_row, row = _numbered(spark, docs)
    return _only(rows, judge(by_row).filter("kept").select("doc_id"), row)


def keep_first_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates (five-word shingles, similarity 0.8), that with the lowest doc_id.

    Repeated rows are copies.  Rows without a doc_id come last in their group, and texts without words all stay.
    """
    rows, by_row, row = _numbered(spark, docs)
    groups = near_duplicates(by_row).select(F.col("doc_id").alias(row), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row)
    first = rows.select(row, "doc_id").join(groups, row).groupBy("component_id").agg(F.min(order)[row].alias(row))
    return _only(rows, first.select(row), row)


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without questions of the folder's benchmark.  Null and empty texts hold none and stay."""
    rows, by_row, row = _numbered(spark, docs)
    found = find_questions(by_row, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _only(rows, found.select("doc_id").distinct(), row, "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often and in the order that the source mix takes them, each row planned for itself.

    Null and empty texts have no words and are never taken; a null source is one of its own.
    """
    rows, _, row = _numbered(spark, docs)
    named = f"{row}_id"
    mixed = mixed_documents(rows.withColumnRenamed("doc_id", named).withColumnRenamed(row, "doc_id"))
    return mixed.drop("doc_id").withColumnRenamed(named, "doc_id").select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All columns of every row with its shard and slot, one row for each time that the mix takes a document.

    Null texts count as empty; an own column named shard or slot is replaced.
    """
    rows, by_row, row = _numbered(spark, docs)
    places = stored(assign_shards(by_row).select(F.col("doc_id").alias(row), "shard", "slot"))
    return rows.drop("shard", "slot").join(places, row).drop(row)


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_first_copies),
    ("benchmark decontamination", drop_benchmark),
    ("source mix", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; what each keeps is stored in the shared folder."""
    docs, base = spark.read.parquet(f"{sf_dir}/documents.parquet"), job_dir(spark, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{base}/{number}")
        docs = spark.read.parquet(f"{base}/{number}")
    return docs
