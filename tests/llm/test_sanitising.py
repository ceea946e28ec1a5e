"""Test PII detection against reference regexes and disclosure rules against hand-computed cases.

All addresses, numbers and names here are synthetic test data.
"""

import random
import re

from sidelined.llm import queries
from sidelined.llm.sanitising import DisclosureRules, sanitise
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    make_edge_case_rows,
    get_texts_by_id,
)
from tests.llm.plain import uses_python_udf, sha256


def extract_digits(text):
    return [int(character) for character in text if character in "0123456789"]


def passes_luhn(text):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(extract_digits(text)))
        )
        % 10
        == 0
    )


ENTITY_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 12 <= len(extract_digits(text)) <= 19 and passes_luhn(text),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_entities(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in ENTITY_RULES.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_entities_match_reference_regexes(spark, as_if_large):
    fragments = [
        "a",
        "b.c",
        "@",
        "_",
        ".",
        "-",
        " ",
        "+1",
        "0",
        "255",
        "256",
        "4" + "1" * 15,
        "1.2.3.4",
        "(55)",
        "é😀",
    ]
    rng = random.Random(0)
    rows = [(i, "".join(rng.choices(fragments, k=40))) for i in range(300)]
    rows += [
        (300, "a@b.c_d@e.f 0001.2.3.0255.7.8.9.10 +4 1111 1111 1117"),
        *make_edge_case_rows(),
    ]
    result_df = sanitise(make_documents_df(spark, rows))
    actual = {
        doc_id: [tuple(span) for span in row.spans if span.kind in ENTITY_RULES]
        for doc_id, row in collect_by_id(result_df).items()
    }
    assert actual == {
        doc_id: find_entities(text) for doc_id, text in get_texts_by_id(rows).items()
    }
    assert {span[0] for spans in actual.values() for span in spans} == set(ENTITY_RULES)
    assert not uses_python_udf(result_df)


def test_disclosing_terms_are_generalised_or_removed(spark):
    rows = [
        (1, "😀 write to Thornbury at kim@mail.example about the zyxwv"),
        (2, "the zyxwv of thornbury is KIM@mail.example alone"),
        # Exact duplicates do not count as independent evidence of co-occurrence.
        (3, "the quaggle is at 10.0.0.1"),
        (4, "the quaggle is at 10.0.0.1"),
        (5, "call +4 1111 1111 1119."),
        (6, "1" * 200_000 + " " + "a" * 200_000 + "@ b@c" + ".d" * 50_000),
        *[
            (i, f"those write to the mail about it, is of example at {'n' * i}")
            for i in range(10, 30)
        ],
    ]
    result = collect_by_id(sanitise(make_documents_df(spark, rows)))
    assert result[1].text == "😀 write to Tho* at [EMAIL] about the "
    assert list(map(tuple, result[1].spans)) == [
        ("generalised", 11, 20),
        ("email", 24, 40),
        ("removed", 51, 56),
    ]
    assert result[2].text == "the  of tho* is [EMAIL] alone"
    assert result[3].text == result[4].text == "the quaggle is at [IP]"
    assert (result[5].text, [span.kind for span in result[5].spans]) == (
        "call [PHONE].",
        ["phone", "card"],
    )
    assert [tuple(span) for span in result[6].spans] == [("email", 400_003, 500_006)]
    assert all(
        result[doc_id].text == text and not result[doc_id].spans
        for doc_id, text in rows[6:]
    )


def test_disclosure_threshold_is_fraction_of_entity_information_content(spark):
    # The address is in 2 of 16 documents (3 bits). "harbour" is in 4, and so discloses 2 of those bits.
    rows = [
        (1, "harbour a@b.c x"),
        (2, "harbour a@b.c y"),
        (3, "harbour"),
        (4, "harbour"),
    ]
    docs_df = make_documents_df(spark, rows + [(i, "hard") for i in range(5, 17)])
    assert (
        collect_by_id(sanitise(docs_df, DisclosureRules(max_disclosure=0.66)), "text")[
            1
        ]
        == "har* [EMAIL] x"
    )
    assert (
        collect_by_id(sanitise(docs_df, DisclosureRules(max_disclosure=0.67)), "text")[
            1
        ]
        == "harbour [EMAIL] x"
    )


def test_query_reports_entity_spans_and_hashes_on_sample(
    spark, small_dir, sample_texts
):
    result = collect_by_id(queries.personal_data_spans(spark, small_dir))
    assert result.keys() == sample_texts.keys()
    for doc_id, text in sample_texts.items():
        expected_spans = [":".join(map(str, span)) for span in find_entities(text)]
        assert result[doc_id].base_sha256 == sha256(",".join(expected_spans))
        assert set(expected_spans) <= set(result[doc_id].spans.split(","))
        assert all(
            result[doc_id][f"n_{kind}"]
            == sum(span.startswith(kind) for span in expected_spans)
            for kind in ENTITY_RULES
        )


def test_empty_input_returns_no_rows(spark):
    assert sanitise(make_documents_df(spark, [])).collect() == []
