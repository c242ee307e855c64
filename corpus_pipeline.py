"""A training corpus from raw documents, in five stages.

Documents of poor or toxic quality, outliers and failures of the text rules, all
but one of each group of near copies, and documents that hold benchmark items are
left out; the others become sampled subword pieces. Each stage reads all that the
one before kept. ``run`` writes every stage's result as Parquet before the next
begins, so a lost executor or a stopped job never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontaminate, grading, pieces, quality, simhash
from tidemark.sources.tables import new_folder, read_table, write_version


def select_by_grade(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the ordinal classifier, fitted on the labelled ones,
    expects to be good."""
    graded = grading.graded_documents(docs, read_table(spark, sf_dir, "labels"))
    return graded.filter(F.col("grade.kept")).select(*docs.columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and are no outlier in their language
    and source."""
    rejected = quality.judged(docs, new_folder(spark, "quality")).filter(~F.col("kept")).select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of each group of near copies."""
    groups = simhash.near_duplicates(docs, new_folder(spark, "simhash"), shingle_words=4, max_bits=4)
    copies = groups.filter(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no benchmark item occurs."""
    return decontaminate.without_items(docs, read_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as sampled piece ids that decode to the same texts."""
    return pieces.encoded(docs)


STAGES = [
    ("quality classifier", select_by_grade),
    ("quality rules", apply_quality_rules),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_items),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_folder(spark, "corpus")
    for _, stage in STAGES:
        docs = spark.read.parquet(write_version(stage(spark, docs, sf_dir), folder))
    return docs
