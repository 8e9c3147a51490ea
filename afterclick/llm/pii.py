"""Information-theoretic PII sanitisation (based on Sánchez and Batet, 2016), using only DataFrame operations.

Regular expressions detect the *protected entities*: email and IP addresses, card and phone numbers. Masking them is not
enough if other terms allow re-identification, such as a surname that reveals an email address. A term's disclosure risk
is estimated over the whole corpus as the fraction of the entity's information content that it carries:

    disclosure(term, entity) = PMI(entity; term) / IC(entity) = log(p(entity | term) / p(entity)) / -log p(entity)

Probabilities are document-level, so a name in a letterhead co-occurs with the address in the signature. The disclosure
is 1 if the term only occurs with the entity, and 0 if the two are independent. In documents that mention the entity,
a term is generalised to its initial at one threshold and removed at a higher one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    exists,
    explode,
    expr,
    forall,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_divide,
    unhex,
    when,
)

from afterclick.llm.relational import (
    join_with_salt,
    bind_once,
    replace_spans,
    text_or_empty,
    unique_column_name,
)
from afterclick.llm.runtime import Scratch
from afterclick.operators.bloom import bloom_prefilter
from afterclick.operators.skew import join_skewed

GENERALISED, REMOVED = "generalised", "removed"

_LETTER_PATTERN = r"[\p{L}\p{M}]"
_TERM_PATTERN = f"{_LETTER_PATTERN}+"


def _extract_digits(found: Column) -> Column:
    return regexp_replace(found, "[^0-9]", "")


def _has_valid_octets(found: Column) -> Column:
    return forall(
        split(found, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(found: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    checksum = aggregate(
        transform(split(reverse(_extract_digits(found)), ""), luhn_value),
        lit(0),
        lambda acc, x: acc + x,
    )
    return when(
        length(_extract_digits(found)).between(13, 19), checksum % 10 == 0
    ).otherwise(False)


@dataclass(frozen=True)
class EntityKind:
    """A type of protected entity, defined by the leftmost matches of ``pattern`` that pass ``is_valid``.

    ``identity`` normalises a match so that mentions of the same entity compare equal. ``clue`` is a prefilter regex:
    texts that do not match it are skipped.
    """

    name: str
    pattern: str
    clue: str = ""
    is_valid: Callable[[Column], Column] = isnotnull
    identity: Callable[[Column], Column] = lower


# Lookbehinds and possessive quantifiers don't affect matches. They avoid quadratic time and deep recursion on long runs.
ENTITY_KINDS = (
    EntityKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    EntityKind(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"\.[0-9]", _has_valid_octets
    ),
    EntityKind(
        "card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9]", _is_card_number, _extract_digits
    ),
    EntityKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        r"\+",
        lambda found: length(_extract_digits(found)).between(9, 15),
        _extract_digits,
    ),
)


@dataclass(frozen=True)
class DisclosureRule:
    """Thresholds for generalising or removing a term that discloses an entity.

    A term co-occurs with an entity if at least ``min_contexts`` distinct texts contain both, at any distance. A value
    of 1 catches a name that only appears with its owner's number. Higher values avoid false positives on rare words
    that co-occur by chance, even if the text has many duplicates.
    """

    generalise_from: float = 0.75
    remove_from: float = 0.95
    min_contexts: int = 1


def sanitise(
    docs: DataFrame,
    kinds: Sequence[EntityKind] = ENTITY_KINDS,
    rule: DisclosureRule = DisclosureRule(),
    *,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Add ``spans`` and the ``sanitised`` text to every row, replacing existing columns with those names.

    Each span has a ``kind``, ``start`` and exclusive ``end`` in code points. Spans are sorted by kind (``kinds`` in
    order, then ``generalised`` and ``removed``) and then by start. Kinds are matched independently, so spans may
    overlap; the sanitised text masks their union. Documents without a protected entity are unchanged.

    A null text has no spans and stays null. Every row is kept and counts as a document regardless of its id, and
    identical texts get identical results. Empty input produces an empty result.
    """
    scratch = scratch or Scratch(docs.sparkSession)
    texts = docs.select(text_or_empty().alias("text"))
    with Scratch(docs.sparkSession) as temp_scratch:
        has_entity = reduce(
            or_,
            (
                exists(_extract_matches(kind), lambda found: kind.is_valid(found))
                for kind in kinds
            ),
        )
        distinct_texts = (
            texts.filter(has_entity).groupBy("text").agg(count("*").alias("copies"))
        )
        pii_texts = temp_scratch.store(
            distinct_texts.withColumn("text_key", _text_key())
        )
        mentions = temp_scratch.store(_find_mentions(pii_texts, kinds))
        risks = temp_scratch.store(
            _find_disclosure_risks(texts, pii_texts, mentions, rule, temp_scratch)
        )
        spans = mentions.select(
            "text_key",
            "kind",
            "start",
            "end",
            expr("'[' || upper(kind) || ']' AS mask"),
        )
        spans = spans.unionByName(_find_term_spans(pii_texts, mentions, risks, rule))
        findings = scratch.store(
            _aggregate_spans(
                spans, [*(kind.name for kind in kinds), GENERALISED, REMOVED]
            )
        )

    key_col = unique_column_name(docs, "text_key")
    finding_col = unique_column_name(docs, "finding")
    joined = join_with_salt(
        docs.withColumn(key_col, _text_key()),
        findings.toDF(key_col, finding_col),
        key_col,
        col("doc_id"),
        "left",
    )
    output_columns = {
        "spans": coalesce(col(finding_col)["spans"], array()),
        "sanitised": replace_spans(
            col("text"), col(finding_col)["cuts"], lambda span: span["mask"]
        ),
    }
    return joined.withColumns(output_columns).drop(key_col, finding_col)


def _text_key() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _extract_matches(kind: EntityKind) -> Column:
    return when(
        col("text").rlike(kind.clue), regexp_extract_all("text", lit(kind.pattern), 0)
    )


def _extract_terms(text: Column) -> Column:
    return array_distinct(regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0))


def _with_positions(matches: DataFrame, *partition_by: str) -> DataFrame:
    """Add ``start`` and ``end`` to each text's numbered matches, using a running sum of match and gap lengths."""
    running_window = (
        Window.partitionBy("text_key", *partition_by)
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_end = matches.withColumn(
        "end", F.sum(col("gap") + length("found")).over(running_window)
    )
    return with_end.withColumn("start", col("end") - length("found"))


def _find_mentions(pii_texts: DataFrame, kinds: Sequence[EntityKind]) -> DataFrame:
    """Return each valid match with its span and normalised ``entity``."""

    def extract_match_structs(kind: EntityKind) -> Column:
        def to_struct(gaps: Column, found: Column, index: Column) -> Column:
            return struct(
                lit(kind.name).alias("kind"),
                index.alias("number"),
                found.alias("found"),
                length(get(gaps, index)).alias("gap"),
                when(
                    kind.is_valid(found),
                    concat(lit(f"{kind.name}:"), kind.identity(found)),
                ).alias("entity"),
            )

        def to_structs(matches: Column) -> Column:
            gaps = split("text", kind.pattern)
            structs = bind_once(
                gaps,
                lambda gaps: transform(
                    matches, lambda found, index: to_struct(gaps, found, index)
                ),
            )
            return when(size(matches) > 0, structs).otherwise(array())

        return bind_once(_extract_matches(kind), to_structs)

    matches = pii_texts.select(
        "text_key", "copies", inline(concat(*map(extract_match_structs, kinds)))
    )
    return (
        _with_positions(matches, "kind")
        .filter("entity IS NOT NULL")
        .drop("number", "found", "gap")
    )


def _find_disclosure_risks(
    texts: DataFrame,
    pii_texts: DataFrame,
    mentions: DataFrame,
    rule: DisclosureRule,
    scratch: Scratch,
) -> DataFrame:
    """Return the ``entity`` and ``term`` pairs whose document-level ``disclosure`` meets the masking threshold."""
    n_docs = texts.count()
    text_entities = mentions.select("entity", "text_key", "copies").distinct()
    with_entity_counts = join_skewed(
        text_entities,
        text_entities.groupBy("entity").agg(F.sum("copies").alias("n_entity")),
        ["entity"],
    )

    term = explode(_extract_terms(col("text"))).alias("term")
    terms = pii_texts.select("text_key", term)
    term_counts = scratch.store(
        bloom_prefilter(texts.select(term), terms, ["term"])
        .groupBy("term")
        .agg(count("*").alias("n_term"))
    )

    def disclosure_score(n_both: Column) -> Column:
        information_content = log(n_docs / col("n_entity"))
        return try_divide(
            log(n_both / col("n_term")) + information_content, information_content
        )

    # The co-occurrence count is at most min(n_entity, n_term). This upper bound prunes most pairs before the shuffle.
    may_disclose = disclosure_score(least("n_entity", "n_term")) >= rule.generalise_from
    pairs = (
        join_skewed(terms, term_counts, ["term"])
        .join(with_entity_counts, "text_key")
        .filter(may_disclose)
    )
    aggregates = F.sum("copies").alias("n_both"), count("*").alias("n_contexts")
    pair_counts = pairs.groupBy("entity", "term", "n_entity", "n_term").agg(*aggregates)
    supported_pairs = pair_counts.filter(col("n_contexts") >= rule.min_contexts)
    scored = supported_pairs.select(
        "entity", "term", disclosure_score(col("n_both")).alias("disclosure")
    )
    return scored.filter(col("disclosure") >= rule.generalise_from)


def _find_term_spans(
    pii_texts: DataFrame, mentions: DataFrame, risks: DataFrame, rule: DisclosureRule
) -> DataFrame:
    """Return a span for every occurrence of a term that discloses an entity in the same text.

    Risks are joined on term first, so an entity with many disclosing terms only adds rows for those that occur.
    """
    text_entities = mentions.select("text_key", "entity").distinct()
    at_risk_texts = pii_texts.join(
        join_skewed(text_entities, risks.select("entity").distinct(), ["entity"]),
        "text_key",
        "left_semi",
    )
    words = arrays_zip(
        regexp_extract_all("text", lit(_TERM_PATTERN), 0).alias("found"),
        split("text", _TERM_PATTERN).alias("before"),
    )
    tokens = at_risk_texts.repartition("text_key").select(
        "text_key", posexplode(words).alias("number", "word")
    )
    tokens = tokens.selectExpr(
        "text_key", "number", "word.found", "length(word.before) AS gap"
    )
    terms = _with_positions(tokens.filter("found IS NOT NULL")).withColumn(
        "term", lower("found")
    )
    candidate_terms = join_skewed(
        bloom_prefilter(terms, risks, ["term"]), risks, ["term"]
    )
    disclosing_terms = candidate_terms.join(
        text_entities, ["text_key", "entity"], "left_semi"
    )
    max_disclosures = disclosing_terms.groupBy("text_key", "start", "end", "found").agg(
        F.max("disclosure").alias("disclosure")
    )
    is_removed = col("disclosure") >= rule.remove_from
    return max_disclosures.select(
        "text_key",
        when(is_removed, REMOVED).otherwise(GENERALISED).alias("kind"),
        "start",
        "end",
        when(is_removed, "[REMOVED]")
        .otherwise(expr("left(found, 1) || '.'"))
        .alias("mask"),
    )


def _aggregate_spans(spans: DataFrame, kind_order: list[str]) -> DataFrame:
    """Collect each text's reported ``spans`` and the non-overlapping ranges (``cuts``) used to mask them."""
    rank = array_position(lit(kind_order), col("kind"))
    by_start = Window.partitionBy("text_key").orderBy("start", desc("end"), rank)
    previous_max_end = F.max("end").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    clipped_spans = spans.withColumn("first_free", greatest("start", previous_max_end))
    mask_span = when(
        col("first_free") < col("end"),
        struct(col("first_free").alias("start"), "end", "mask"),
    )
    sorted_spans = sort_array(
        collect_list(struct(rank.alias("rank"), "kind", "start", "end"))
    )
    reported_spans = transform(sorted_spans, lambda span: span.dropFields("rank"))
    finding = struct(
        reported_spans.alias("spans"), sort_array(collect_list(mask_span)).alias("cuts")
    )
    return clipped_spans.groupBy("text_key").agg(finding.alias("finding"))
