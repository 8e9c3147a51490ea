"""Build token shards from raw documents: filter toxicity, remove near duplicates, decontaminate, mix and tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark``
tables. All stages except the last preserve the input columns, whatever their names. Empty input yields empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from afterclick.llm.decontamination import mark_contamination
from afterclick.llm.jaccard import keep_first_per_group, find_near_duplicate_groups
from afterclick.llm.queries import (
    TOXICITY_THRESHOLD,
    plan_production_mix,
    fit_production_toxicity_model,
    read_table,
    store_and_audit_tokens,
)
from afterclick.llm.relational import filter_by_text
from afterclick.llm.runtime import Scratch
from afterclick.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents.

    The score depends only on the text. Null text is treated as empty.
    """
    model = fit_production_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return filter_by_text(
        docs,
        lambda texts: score_toxicity(texts, model).filter(
            col("score") < TOXICITY_THRESHOLD
        ),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each near-duplicate group.

    Documents with no words are retained. Duplicate rows are kept only once.
    """
    return keep_first_per_group(docs, find_near_duplicate_groups(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop whole documents that overlap the benchmark, since the text around a question often contains its answer.

    Documents with null or empty text are retained. Duplicate rows are either all kept or all dropped.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    return filter_by_text(
        docs, lambda texts: mark_contamination(texts, benchmark).filter("n_hit = 0")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the target source weights. Documents with no words are dropped.

    One document per source may be truncated, so ``n_chars`` is recomputed.
    """
    mixed = plan_production_mix(docs).take(docs)
    return (
        mixed.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else mixed
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write every row as token ids, including duplicates, and return a per-row audit of the output files.

    Null text is treated as empty.
    """
    return store_and_audit_tokens(docs, folder)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing Parquet between them, and write the token shards to ``folder``."""
    *transform_stages, (_, write_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with Scratch(spark) as scratch:
        for _, stage in transform_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return write_stage(spark, docs, sf_dir, folder)
