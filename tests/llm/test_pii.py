"""PII detection and redaction tests. All names, addresses and numbers are synthetic."""

import math
import re
from random import Random

import pytest

from afterclick.llm.pii import DisclosureRule, sanitise
from tests.llm.corpora import documents, edge_case_rows, to_multiset


def extract_digits(found):
    return [int(char) for char in found if char.isdigit()]


def is_card(found):
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(found)))
    )
    return 13 <= len(extract_digits(found)) <= 19 and luhn_sum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda found: max(map(int, found.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda found: 9 <= len(extract_digits(found)) <= 15,
    ),
}


def reference_spans(text):
    return tuple(
        (entity_type, *match.span())
        for entity_type, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )


def test_entity_spans_match_reference_detectors(spark):
    rng = Random(7)
    fragments = [
        *"@. -\U0001f600",
        "a@b.c",
        "_x",
        "1.2",
        "255",
        "256",
        "0007",
        "+1 (23",
        "4111 1111 1111 1111",
    ]
    rows = [(doc_id, "".join(rng.choices(fragments, k=25))) for doc_id in range(400)]
    result = sanitise(
        documents(spark, rows), rule=DisclosureRule(generalise_from=2)
    ).collect()
    assert {row.doc_id: tuple(map(tuple, row.spans)) for row in result} == {
        doc_id: reference_spans(text) for doc_id, text in rows
    }
    assert {span.kind for row in result for span in row.spans} == set(
        REFERENCE_DETECTORS
    )


def test_preserves_non_pii_edge_cases_and_masks_overlapping_entities_once(spark):
    clean_rows = [
        *edge_case_rows(),
        (1, "7 " * 100_000),
        (2, "a" * 200_000 + "@"),
        (3, "9" * 100_000 + ".1.1.1"),
    ]
    expected_by_text = {
        "§ +1 2.3.4.5 678 90 §": "§ [PHONE] §",
        "x@" + "a." * 50_000 + "b!": "[EMAIL]!",
    }
    result_df = sanitise(
        documents(spark, clean_rows + [(None, text) for text in expected_by_text] * 2)
    )
    assert to_multiset(result_df.select("doc_id", "sanitised")) == to_multiset(
        clean_rows + [(None, text) for text in expected_by_text.values()] * 2
    )
    assert (
        result_df.filter("size(spans) = 0").count() == len(clean_rows)
        and result_df.first().finding == "mine"
    )


@pytest.mark.parametrize(("shift", "town"), [(-0.01, "O."), (0.01, "Oakby")])
def test_redacts_or_generalises_terms_by_disclosure_score(spark, shift, town):
    filler = "and so on " * 30
    texts = [
        f"Write to Quill of Oakby at q@example.org {filler}said QUILL",
        "Ask for Quill in Oakby: Q@example.org",
        "A fair in Oakby",
        *["The zebra is at z@example.org"] * 3,
        *(
            f"Write to us or ask for one of these at the shop in town {'x' * i}"
            for i in range(94)
        ),
    ]
    disclosure_score = math.log(2 / 3 / (2 / 100)) / -math.log(2 / 100)
    rule = DisclosureRule(generalise_from=disclosure_score + shift, min_contexts=2)
    result_df = sanitise(documents(spark, list(enumerate(texts))), rule=rule)
    assert [row.sanitised for row in result_df.orderBy("doc_id").collect()] == [
        f"Write to [REMOVED] of {town} at [EMAIL] {filler}said [REMOVED]",
        f"Ask for [REMOVED] in {town}: [EMAIL]",
        "A fair in Oakby",
        *["The zebra is at [EMAIL]"] * 3,
        *texts[6:],
    ]


def test_redacts_name_that_only_occurs_with_phone_number(spark):
    texts = ["Call Quill on +1 555 010 0199", *["Call on me"] * 20]
    [row] = (
        sanitise(documents(spark, list(enumerate(texts))))
        .filter("size(spans) > 0")
        .collect()
    )
    assert row.sanitised == "Call [REMOVED] on [PHONE]"
    assert [tuple(span) for span in row.spans] == [
        ("phone", 14, 29),
        ("removed", 5, 10),
    ]


def test_redacts_name_regardless_of_distance_from_entity(spark):
    filler = "and so on " * 300
    expected_by_text = {
        f"Marlowe {filler}m@example.org": f"[REMOVED] {filler}[EMAIL]",
        "Quill, 42 Elm St, card 4111 1111 1111 1111": "[REMOVED], 42 Elm St, card [CARD]",
    }
    texts = [*expected_by_text, *["A card from Elm St and so on"] * 20]
    result_df = sanitise(documents(spark, list(enumerate(texts))))
    assert [row.sanitised for row in result_df.orderBy("doc_id").collect()] == [
        *expected_by_text.values(),
        *texts[2:],
    ]


def test_empty_input_returns_no_rows(spark):
    assert sanitise(documents(spark, [])).isEmpty()
