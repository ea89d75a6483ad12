"""All addresses and numbers in these tests are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings, strategies

from starmart.llm.pii import fit_span_classifiers, tag_personal_data
from starmart.llm.pii_labelers import PII_KINDS, LABELERS, find_candidates, cue_word
from starmart.llm.queries import personal_data_spans
from tests.llm.corpora import documents, read_stored_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

REDACTIONS = {
    "😀 Write to ann.lee@mail.example.com today": "😀 Write to [EMAIL] today",
    "from 10.0.0.255, not 10.0.0.256": "from [IP], not 10.0.0.256",
    "pay 4111-1111-1111-1111 or 4111 1111 1111 1112": "pay [CARD] or 4111 1111 1111 1112",
    "ring +1 (555) 010-9999.": "ring [PHONE].",
    "contact ann [at] example [dot] com now": "contact [EMAIL] now",
    "my amex card 378282246310005 expired": "my amex card [CARD] expired",
    "call (555) 010-9999 after six": "call [PHONE] after six",
    "the server 2001:db8::8a2e:370:7334 is down": "the server [IP] is down",
    "up +1 234 567 in all": "up +1 234 567 in all",
    "order 555-010-9999 has shipped": "order 555-010-9999 has shipped",
    "on 01.02.2024 at 10:30:15": "on 01.02.2024 at 10:30:15",
    "look at this dot here": "look at this dot here",
    "hash ab378282246310005cd": "hash ab378282246310005cd",
    "": "",
}


def find_reference_pii_spans(text):
    def is_valid(kind, value):
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            luhn_sum = sum(
                sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits)
            )
            return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    matches = ((k, m) for k in PII_KINDS for m in re.finditer(PATTERNS[k], text))
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@settings(max_examples=1500)
@given(
    strategies.lists(
        strategies.sampled_from(
            [
                *"a_.-+ (@é٣",
                "a@b.c",
                "1.2",
                ".0255",
                ".256",
                "+12",
                "555",
                "4111111111111111",
            ]
        ),
        max_size=14,
    ).map("".join)
)
def test_spans_marked_certain_match_reference_regexes(text):
    assert [
        span[:3] for span in find_candidates(text) if span.certain
    ] == find_reference_pii_spans(text)


def test_labeler_votes_redact_ambiguous_pii_without_false_positives(spark):
    long_text = "x" * 500_000 + " " + "7" * 500_000 + " a@b.org"
    rows = [*enumerate(REDACTIONS), (None, None), (None, None), (99, long_text)]
    docs_df = documents(spark, rows)
    actual = tag_personal_data(docs_df, fit_span_classifiers(docs_df)).collect()
    expected = {
        **REDACTIONS,
        None: "",
        long_text: long_text.replace("a@b.org", "[EMAIL]"),
    }
    assert (
        len(actual) == len(rows)
        and {row.text: row.redacted for row in actual} == expected
    )
    spans = {row.doc_id: [tuple(span) for span in row.spans] for row in actual}
    assert spans[0] == [("email", 11, 35, True)] and spans[6] == [
        ("phone", 5, 19, False)
    ]


@pytest.mark.parametrize("digit, is_trusted", [(4, True), (9, False)])
def test_reliability_reflects_agreement_with_other_labelers(spark, digit, is_trusted):
    text = f"card {digit}111111111111111 and much later on, far from that word, 4111111111111111"
    rows = [(n, text) for n in range(300)]
    reliability = fit_span_classifiers(documents(spark, rows))["card"].reliability
    estimate = reliability[list(LABELERS).index(cue_word)]
    assert estimate > 0.95 if is_trusted else estimate < 0.6


def test_empty_input_keeps_prior_reliabilities(spark):
    classifiers = fit_span_classifiers(documents(spark, []))
    assert classifiers["ip"].reliability.tolist() == list(LABELERS.values())
    assert tag_personal_data(documents(spark, []), classifiers).count() == 0


def test_report_counts_and_hashes_spans_marked_certain(spark, medium_source):
    texts = dict(read_stored_rows(medium_source, "documents", "doc_id", "text"))
    actual = personal_data_spans(spark, medium_source).collect()
    assert len(actual) == len(texts) and any(row.spans for row in actual)
    for row in actual:
        spans = find_reference_pii_spans(texts[row.doc_id])
        span_strings = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PII_KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert set(span_strings) <= set(row.spans.split(","))
