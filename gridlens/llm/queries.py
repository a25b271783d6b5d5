"""Queries of the text operators over a folder of tables, with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import (
    decontamination,
    line_dedup,
    minhash,
    mixing,
    personal_data,
    quality,
    secrets,
    similarity_join,
    toxicity,
    warc,
)
from gridlens.plans.workspace import fresh_folder


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end`` texts with commas between."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _span_report(found: DataFrame, base: tuple[str, ...]) -> DataFrame:
    fixed = F.filter("spans", lambda s: s["kind"].isin(*base))
    return found.select(
        "doc_id", *[_count(k) for k in base],
        F.sha2(_listed(fixed), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
    )


def ngram_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return similarity_join.ngram_jaccard_join(_table(spark, sf_dir, "documents"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rule statistics of every document and whether it is kept."""
    return quality.judge_quality(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in every document: counts by pattern and all spans."""
    docs = _table(spark, sf_dir, "documents")
    return _span_report(secrets.scan_secrets(docs, secrets.learn(docs)), secrets.KINDS[:3])


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    found = personal_data.scan_personal_data(_table(spark, sf_dir, "documents"))
    return _span_report(found, personal_data.BASE_KINDS)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from learning."""
    docs = _table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    marks = _table(spark, sf_dir, "labels").where(~held_out).select("doc_id", "toxic")
    tagger = toxicity.learn(docs, marks)
    return toxicity.score_toxicity(docs, tagger).select(
        "doc_id", held_out.alias("held_out"), "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"), "spans",
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page written to compressed web archives and read back from them."""
    folder = fresh_folder(spark, "archives")
    files = warc.write_archives(_table(spark, sf_dir, "pages"), folder)
    return warc.read_archives(files, folder).drop("payload", "url")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mix of its sources by weight takes."""
    return mixing.mix_documents(_table(spark, sf_dir, "documents"))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or with other numbers, names and units."""
    return decontamination.find_contamination(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without lines that repeat an earlier one up to a few edits."""
    return line_dedup.dedup_lines(_table(spark, sf_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles, and which one is kept."""
    return minhash.near_duplicates(_table(spark, sf_dir, "documents"), width=4)
