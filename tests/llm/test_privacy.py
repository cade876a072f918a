"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import math
import random
import re

import pytest

from returnscope.llm import privacy, queries
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.samples import documents, make_edge_case_rows, prose


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    products = (
        digit * (1 + index % 2)
        for index, digit in enumerate(reversed(extract_digits(value)))
    )
    return (
        13 <= len(extract_digits(value)) <= 19
        and sum(sum(divmod(p, 10)) for p in products) % 10 == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def expected_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def make_email_documents():
    """Build a corpus where "Quorra" co-occurs with an email almost always and "Velm" often."""
    sentence = "Quorra wrote from q@example.org in Velm"
    texts = [f"{prose(n, 5)} {sentence} {prose(n, 5)}" for n in range(9)]
    texts += ["so QUORRA said", *(f"Velm wrote {prose(n, 9)}" for n in range(3))]
    return list(
        enumerate(texts + [f"in {prose(n, 30)} wrote from" for n in range(1_500)])
    )


def test_spans_match_reference_patterns(spark):
    parts = [
        "a@b.c",
        "_x",
        "@",
        ".",
        "-",
        " ",
        " ",
        "+1 (017) 555-7713",
        "1.2.3.4",
        "256",
        "007",
    ]
    parts += ["4111 1111 1111 1111", "😀", "é", "\n", "9", "+", "mail"]
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices(parts, k=25))) for n in range(400)
    ] + make_edge_case_rows()
    annotated_rows = (
        privacy.with_private_spans(documents(spark, rows))
        .select("text", "spans")
        .collect()
    )
    assert len(annotated_rows) == len(rows)
    for text, spans in annotated_rows:
        assert [
            span[:3] for span in spans if span.kind != "term"
        ] == expected_pii_spans(text)
    assert {span.kind for _, spans in annotated_rows for span in spans} >= set(
        REFERENCE_PII_RULES
    )


def test_sanitise_handles_long_tokens_and_many_matches(spark):
    texts = [
        "1" * 300_000,
        "a" * 300_000 + " @",
        "x@" + "y." * 100_000 + "z",
        "a@b.c " * 20_000,
    ]
    sanitised_df = privacy.sanitise(documents(spark, list(enumerate(texts))))
    expected = [*texts[:2], "[email]", "[email] " * 20_000]
    assert_same_rows(sanitised_df.select("doc_id", "text"), enumerate(expected))


def test_disclosure_is_mutual_information_over_information_content(spark, as_if_large):
    disclosures = dict(
        to_tuples(privacy.term_disclosures(documents(spark, make_email_documents())))
    )
    prior = 9 / (len(make_email_documents()) + 1)
    for term, posterior in {
        "quorra": 9 / 10,
        "velm": 9 / 12,
        "wrote": 9 / 1_512,
    }.items():
        assert disclosures[term] == pytest.approx(
            math.log(posterior / prior) / -math.log(prior)
        )


def test_identifying_terms_are_removed_or_generalised_across_corpus(spark, capsys):
    df = documents(spark, make_email_documents())
    sanitised_df = privacy.sanitise(df, privacy.PrivacyPolicy(remove_from=0.97))
    texts = dict(to_tuples(sanitised_df.select("doc_id", "text")))
    assert texts[0] == f"{prose(0, 5)}  wrote from [email] in [name] {prose(0, 5)}"
    assert texts[9] == "so  said"
    assert all(texts[doc_id] == text for doc_id, text in make_email_documents()[13:])
    assert sanitised_df.columns == df.columns
    sanitised_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_duplicate_passages_do_not_trigger_term_redaction(spark):
    rows = [(n, f"Quorra q@example.org {prose(1, 20)} {n}") for n in range(9)] + [
        (9, "Quorra")
    ]
    texts = to_tuples(privacy.sanitise(documents(spark, rows)).select("text"))
    assert all(text.startswith("Quorra") for (text,) in texts)


@pytest.mark.parametrize(
    "letter",
    [
        "{0} Quorra Velm, exp 12/27, card 4111 1111 1111 1111 {1}",
        "Quorra Velm\n{0} {1}\nq@example.org",
    ],
)
def test_disclosure_is_independent_of_term_position(spark, letter):
    texts = [letter.format(prose(n, 20), prose(50 + n, 20)) for n in range(5)]
    texts += [prose(n, 30) for n in range(300)]
    disclosures = dict(
        to_tuples(privacy.term_disclosures(documents(spark, list(enumerate(texts)))))
    )
    assert disclosures["quorra"] == disclosures["velm"] == pytest.approx(1)
    assert not disclosures.keys() & {"4111", "example"}


def test_near_duplicates_count_once_regardless_of_edit_position(spark, as_if_large):
    texts = [f"Quorra {prose(1, 60)} draft{n // 2} q@example.org" for n in range(12)]
    texts += [f"Quorra {prose(n, 60)} q@example.org" for n in (2, 3)] + ["Quorra"]
    texts += [prose(n, 30) for n in range(84)]
    disclosures = dict(
        to_tuples(privacy.term_disclosures(documents(spark, list(enumerate(texts)))))
    )
    assert disclosures["quorra"] == pytest.approx(
        1 - math.log(3 / 4) / math.log(3 / 100)
    )


def test_sanitise_handles_overlapping_spans_custom_phrases_and_edge_cases(
    spark, as_if_large
):
    illness = privacy.entity_kind_from_phrases("illness", ["dragon pox"])
    policy = privacy.PrivacyPolicy((*privacy.STANDARD_KINDS, illness))
    redactions = {
        "😀 10.0.0.1@example.org.": "😀 [email].",
        "Dragon Pox, not dragon poxy": "[illness], not dragon poxy",
    }
    sanitised_df = privacy.sanitise(
        documents(spark, [*enumerate(redactions), *make_edge_case_rows()]), policy
    )
    expected_df = documents(
        spark, [*enumerate(redactions.values()), *make_edge_case_rows()]
    )
    assert_same_rows(sanitised_df, to_tuples(expected_df))


def test_empty_input_returns_no_rows(spark):
    assert privacy.sanitise(documents(spark, [])).isEmpty()


def test_query_returns_span_counts_and_digest(spark, shop_dir, sample_corpus):
    actual = to_tuples(queries.personal_data_spans(spark, shop_dir))
    assert len(actual) == len(sample_corpus)
    for doc_id, *counts, digest, serialised_spans in actual:
        spans = expected_pii_spans(sample_corpus.text[doc_id])
        expected_serialised = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert counts == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PII_RULES
        ]
        assert digest == hashlib.sha256(expected_serialised.encode()).hexdigest()
        assert serialised_spans.startswith(expected_serialised)
