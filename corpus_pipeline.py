"""Prepare a training corpus: each stage works on what the one before it kept.

Every stage takes ``(spark, docs, sf_dir)`` with documents of ``doc_id, text,
lang, source, n_chars`` and reads what else it needs from ``sf_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.decontamination import remove_contaminated
from gridlens.llm.line_dedup import dedup_lines
from gridlens.llm.mixing import mix_documents
from gridlens.llm.quality import judge_quality
from gridlens.llm.similarity_join import ngram_jaccard_join
from gridlens.llm.storage import stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    verdicts = judge_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.join(verdicts.where("kept").select("doc_id").distinct(), "doc_id", "left_semi").select(*docs.columns)


def repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat earlier ones; those with nothing left go."""
    cleaned = dedup_lines(docs).where((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S"))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates."""
    firsts = ngram_jaccard_join(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(firsts, "doc_id", "left_semi").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the mix takes, with the number of times each is used."""
    taken = mix_documents(docs).where("taken > 0").select("doc_id", (F.col("taken") / F.col("size")).cast("int").alias("uses"))
    return docs.join(taken.dropDuplicates(["doc_id"]), "doc_id").select(*docs.columns, "uses")


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", repeated_lines),
    ("n-gram Jaccard join", near_duplicates),
    ("benchmark decontamination", benchmark_leaks),
    ("mixing sources to target weights", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written before the next begins."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-"))
    return docs
