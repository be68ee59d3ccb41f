"""Tests for PII detection and masking of disclosing terms. All names, addresses and numbers are synthetic."""

import math
import random
import re
import time
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm.identifiers import find_identifiers
from quayside.llm.pii import Sanitiser
from tests.llm.support import EDGE_CASE_TEXTS, make_docs, collect_by_doc_id, random_text

FRAGMENTS = [
    "a",
    "b.c",
    "@",
    "@x.y",
    ".",
    "-",
    " ",
    "+",
    "(",
    "é",
    "1",
    "0255",
    "256",
    "1.2",
    "4242 4242",
    "42424242",
]
MULTI_CONTEXT_SANITISER = Sanitiser(min_contexts=2)


def extract_digits(match):
    return [int(character) for character in match if character.isdigit()]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    (
        "ip",
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    (
        "card",
        r"[0-9]([ -]?[0-9])+",
        lambda match: 12 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    (
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_find_identifiers_matches_reference_regexes(text):
    text = text.encode().decode("latin-1")
    expected = [
        (kind, *match.span())
        for kind, pattern, is_valid in REFERENCE_RULES
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    assert find_identifiers(text.encode("latin-1")) == expected


def test_find_identifiers_runs_in_linear_time_on_repetitive_input():
    start_time = time.process_time()
    for fragment in (b"a", b"1", b"1 ", b" @a.b", b"+1", b"@"):
        assert find_identifiers(fragment * 200_000 + b" ") == []
    assert find_identifiers(b"0" * 9000 + b".1.2.3") == [("ip", 0, 9006)]
    assert time.process_time() - start_time < 10


@pytest.fixture(scope="module")
def texts():
    """Return a corpus where Quillon always, and Marsh almost always, co-occurs with one email address.

    The word "the" appears in nearly every document.
    """
    disclosing_texts = [
        f"{random_text(n, 3)} the Quillon Marsh wrote from {'Q' if n else 'q'}@example.org"
        for n in range(12)
    ]
    duplicate_texts = ["Copied words by +44 20 7946 0000"] * 3
    clean_texts = [f"the {random_text(n, 9)} wrote from" for n in range(100, 400)]
    return [
        *disclosing_texts,
        "🙂 ask MARSH",
        *duplicate_texts,
        "é 10.0.0.1 +4242 4242 4242",
        *EDGE_CASE_TEXTS,
        *clean_texts,
    ]


def test_disclosure_is_mutual_information_over_information_content(spark, texts):
    rows_by_term = {
        row.term: row
        for row in MULTI_CONTEXT_SANITISER.disclosures(
            make_docs(spark, texts)
        ).collect()
    }
    assert {row.entity for row in rows_by_term.values()} == {"email:q@example.org"}
    assert set(rows_by_term) == {"the", "quillon", "marsh", "wrote", "from"}
    for term, n_term in [("quillon", 12), ("marsh", 13), ("the", 312)]:
        p_entity = 12 / len(texts)
        p_term = n_term / len(texts)
        assert rows_by_term[term].disclosure == pytest.approx(
            math.log(p_entity / (p_entity * p_term)) / -math.log(p_entity)
        )


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_masks_disclosing_terms_across_corpus_and_preserves_clean_texts(
    request, session, texts
):
    result_df = MULTI_CONTEXT_SANITISER.sanitise(
        make_docs(request.getfixturevalue(session), texts)
    )
    actual = collect_by_doc_id(result_df, "sanitised_text", "pii_spans")
    assert actual[0][0] == f"{random_text(0, 3)} the  [name] wrote from [email]"
    assert [span.kind for span in actual[0][1]] == ["removed", "generalised", "email"]
    assert actual[12] == ("🙂 ask [name]", [("generalised", 6, 11)])
    assert actual[13] == ("Copied words by [phone]", [("phone", 16, 32)])
    assert actual[16] == (
        "é [ip] [phone]",
        [("ip", 2, 10), ("phone", 11, 26), ("card", 12, 26)],
    )
    assert actual[17:] == [(text or "", []) for text in texts[17:]]


def test_removes_name_after_single_cooccurrence_with_email_by_default(spark):
    texts = [
        "Rare words, then write a note to Ysolde at y@example.org",
        *["then write a note to us at home"] * 9,
    ]
    actual = collect_by_doc_id(
        Sanitiser().sanitise(make_docs(spark, texts)), "sanitised_text"
    )
    assert actual == [" , then write a note to  at [email]", *texts[1:]]


def test_masks_protected_condition_and_generalises_correlated_drug(spark):
    texts = [f"{random_text(n, 2)} Glimpox needs zorvatin" for n in range(9)] + [
        "took zorvatin",
        *map(str, range(90)),
    ]
    sanitiser = Sanitiser(
        ["glimpox"],
        {"zorvatin": "medicine"},
        min_contexts=2,
        generalise_from=0.9,
        remove_from=2,
    )
    actual = collect_by_doc_id(
        sanitiser.sanitise(make_docs(spark, texts)), "sanitised_text"
    )
    assert actual[8:11] == [
        f"{random_text(8, 2)} [protected] [term] medicine",
        "took medicine",
        "0",
    ]


def test_removes_name_regardless_of_distance_from_email(spark):
    body = random_text(0, 200)
    texts = [f"Dear Ysolde {body} y@example.org", *[f"Dear {body}"] * 9]
    actual = collect_by_doc_id(
        Sanitiser().sanitise(make_docs(spark, texts)), "sanitised_text"
    )
    assert actual == [f"Dear  {body} [email]", *texts[1:]]


def test_counts_cooccurrence_for_name_near_far_from_or_inside_email(spark):
    body = random_text(0, 30)
    email = "quillon@example.org"
    texts = [
        *[f"Quillon {email}"] * 8,
        *[f"Quillon {body} {email}"] * 3,
        email,
        *[body] * 20,
    ]
    (row,) = (
        Sanitiser()
        .disclosures(make_docs(spark, texts))
        .where("term = 'quillon'")
        .collect()
    )
    assert (row.n_both, row.n_term, row.n_entity, row.disclosure) == (12, 12, 12, 1)


@pytest.mark.parametrize(
    ("session", "threshold"), [("spark", 0.97), ("spark", 1.0), ("strained_spark", 0.7)]
)
def test_masked_terms_match_brute_force_pair_scoring(request, session, threshold):
    rng, texts = random.Random(1), []
    for _ in range(300):
        person_ids = [int(rng.expovariate(0.2)) for _ in range(rng.randrange(3))]
        words = [f"w{int(rng.expovariate(0.01))}" for _ in range(20)] + [
            "all@example.org"
        ]
        words += [
            f"p{n}@example.{tld}"
            for n in person_ids
            if rng.random() < 0.95
            for tld in ("org", "net")
        ]
        words += [f"p{n}" for n in person_ids if rng.random() < 0.7]
        texts.append(" ".join(rng.sample(words, len(words))))

    terms = [set(re.findall(r"\w+", text)) for text in texts]
    entities = [set(re.findall(r"p\d+@\S+", text)) for text in texts]
    doc_counts = Counter(item for doc_items in terms + entities for item in doc_items)
    pair_counts = Counter(
        (term, entity)
        for doc_terms, doc_entities in zip(terms, entities)
        for term in doc_terms
        for entity in doc_entities
    )
    disclosing_terms = {
        term
        for (term, entity), n_both in pair_counts.items()
        if 1
        - math.log(doc_counts[term] / n_both)
        / math.log(len(texts) / doc_counts[entity])
        >= threshold
    }
    result_df = Sanitiser(generalise_from=threshold).sanitise(
        make_docs(request.getfixturevalue(session), texts)
    )
    assert disclosing_terms
    for text, spans in zip(
        texts, collect_by_doc_id(result_df, "pii_spans"), strict=True
    ):
        assert [text[start:end] for _, start, end in spans] == [
            w for w in text.split() if "@" in w or w in disclosing_terms
        ]


def test_removes_all_names_from_large_contact_list_without_cross_join(spark):
    names, emails = (
        " ".join(map(template.format, range(20_000)))
        for template in ("name{}", "box{}@example.org")
    )
    texts = [f"{title} {names} {emails}" for title in ("staff", "list")] + [
        "staff list"
    ] * 8
    actual = collect_by_doc_id(
        Sanitiser().sanitise(make_docs(spark, texts)), "sanitised_text"
    )
    assert [set(text.split()) for text in actual[:3]] == [
        {"staff", "[email]"},
        {"list", "[email]"},
        {"staff", "list"},
    ]
