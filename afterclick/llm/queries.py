"""Queries that run each operator on a full table with production settings, as functions of ``(spark, data_dir)``.

``data_dir`` contains ``documents``, ``labels``, ``benchmark`` and ``conversations`` as ``<name>.parquet``. Each query
returns a per-document report or the cleaned texts.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    sha2,
    size,
    transform,
)

from afterclick.llm.backoff import backoff_scores
from afterclick.llm.chat import conversation_digests, format_conversations
from afterclick.llm.decontamination import mark_contamination, text_without_spans
from afterclick.llm.exact_dedup import find_exact_duplicates
from afterclick.llm.jaccard import find_near_duplicate_groups
from afterclick.llm.mixing import Mix, plan_mix
from afterclick.llm.pii import ENTITY_KINDS, sanitise
from afterclick.llm.runtime import Scratch, configure_session
from afterclick.llm.token_shards import write_token_shards
from afterclick.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from afterclick.sources.inputs import DataDir, Inputs

# Texts scoring at or above this threshold are classified as toxic.
TOXICITY_THRESHOLD = 0.5
# Weights assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (3, 1, 2)
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def read_table(spark: SparkSession, data_dir: DataDir, name: str) -> DataFrame:
    """Read a corpus table by name."""
    return Inputs(configure_session(spark), data_dir).table(name)


def _read_texts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def audit_chat_format(turns: DataFrame) -> DataFrame:
    """Format and store conversations, then compute digests of the content parsed back from the stored text."""
    return conversation_digests(
        Scratch(turns.sparkSession).store(format_conversations(turns))
    )


def chat_format(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Render each conversation as training text, with the spans that contribute to the loss."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def language_model_scores(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Score each document with a leave-one-out Stupid Backoff trigram model."""
    return backoff_scores(_read_texts(spark, data_dir))


def plan_production_mix(docs: DataFrame) -> Mix:
    """Plan a mix of 1.5x the corpus size, weighted by ``SOURCE_WEIGHTS``, with at most two epochs per document."""
    weight = get(
        lit(list(SOURCE_WEIGHTS)),
        (col("source_rank") % len(SOURCE_WEIGHTS)).cast("int"),
    )
    return plan_mix(docs, weight, budget_share=1.5, max_epochs=2)


def source_mix(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's size and target."""
    mix = plan_production_mix(read_table(spark, data_dir, "documents"))
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def _is_held_out() -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def fit_production_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the toxicity model, holding out 20% of the labels for evaluation."""
    return fit_toxicity(docs, labels.filter(~_is_held_out()))


def toxicity_scores(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out of training."""
    docs = _read_texts(spark, data_dir)
    scored = score_toxicity(
        docs, fit_production_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "log_ratio",
    )


def benchmark_contamination(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and hash the ids of the matching items."""
    annotated = mark_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return annotated.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS long) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def texts_without_benchmark_passages(
    spark: SparkSession, data_dir: DataDir
) -> DataFrame:
    """Remove passages that overlap the benchmark, returning each document's cleaned text and the removed spans."""
    annotated = mark_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return annotated.select("doc_id", text_without_spans().alias("text"), "spans")


def store_and_audit_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token shards and read back each document's offset, length and checksum.

    By default, shards are written to a new scratch directory and the tokenizer is loaded from ``$TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    output_dir = output_dir or Scratch(docs.sparkSession).new_folder()
    stored_docs = write_token_shards(
        docs, output_dir, tokenizer_path, end_id=END_OF_DOCUMENT_ID
    ).documents()
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def token_output(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to ``folder`` as token ids and return a per-document audit of the output files."""
    return store_and_audit_tokens(_read_texts(spark, data_dir), folder, tokenizer_dir)


def personal_data(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count each document's protected entities and list the spans of those entities and their disclosing terms."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    kind_names = [kind.name for kind in ENTITY_KINDS]
    return sanitise(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(name)).cast("long").alias(f"n_{name}")
            for name in kind_names
        ),
        sha2(format_spans(filter_spans(*kind_names)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def texts_without_personal_data(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Mask protected entities and disclosing terms, returning each document's sanitised text and the masked spans."""
    return sanitise(_read_texts(spark, data_dir)).select(
        "doc_id", col("sanitised").alias("text"), "spans"
    )


def exact_copies(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Map each document to the canonical document retained by exact deduplication on text."""
    return find_exact_duplicates(_read_texts(spark, data_dir)).documents


def near_copies(
    spark: SparkSession, data_dir: DataDir, *, count_links: bool = False
) -> DataFrame:
    """Assign each document to a near-duplicate group, using five-word shingles and a Jaccard threshold of 0.8.

    ``count_links`` adds each document's number of neighbours that meet the threshold.
    """
    return find_near_duplicate_groups(
        _read_texts(spark, data_dir), count_links=count_links
    ).drop("row_key", "is_first")


def get_reference_sql(query: Callable) -> str:
    """Return the query's reference SQL, used to validate its results against DuckDB on small tables."""
    return (files(__package__) / "sql" / f"{query.__name__}.sql").read_text("utf-8")
