"""Tests for benchmark decontamination against a brute-force reference. The questions and answers are synthetic."""

import random
import re

import pytest

from quayside.llm.decontamination import Decontaminator
from tests.llm.support import EDGE_CASE_TEXTS, make_docs, collect_by_doc_id, random_text
from tests.support.builders import make_df


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def findings(text, items):
    words = tokenize_words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text)
        ngram_size = min(len(item_words), 13)
        ngrams = [
            item_words[start : start + ngram_size]
            for start in range(len(item_words) - ngram_size + 1)
            if ngram_size
        ]
        for start in range(len(words)):
            if words[start : start + ngram_size] in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                item_ids.add(item_id)
    sorted_ids = sorted(str(item_id) for item_id in item_ids - {None})
    return (
        len(words),
        len(matched_positions),
        sorted_ids,
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


@pytest.mark.parametrize("max_benchmark_bytes", [1 << 20, 400])
def test_annotations_match_brute_force_with_single_or_multiple_automata(
    spark, max_benchmark_bytes
):
    rng = random.Random(0)
    long_item = random_text(1, 40)
    items = [
        (10, long_item),
        (9, long_item[40:] + " end"),
        (2, "Short: École?"),
        (3, "one"),
        (4, "..."),
        (5, None),
    ]
    items += [
        (None, "no id"),
        (2, "Short: École?"),
        (6, "la " * 14),
        (7, random_text(2, 13)),
        (8, "two one"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "SHORT_École",
        "short école",
        "alone",
        "la " * 30,
        "No id",
        "x two",
        "one x",
    ]
    texts += ["one " + random_text(5, 19), "one " + random_text(5, 20)]
    for n in range(60):
        start = rng.randrange(30)
        passage = long_item.split()[start : start + rng.randrange(10, 20)]
        texts.append(
            f"{random_text(n + 10, rng.randrange(400))} {rng.choice([' ', ', ', '\n-']).join(passage)}!"
        )

    decontaminator = Decontaminator(
        make_df(spark, items, "item_id INT, text STRING"),
        max_benchmark_bytes=max_benchmark_bytes,
    )
    actual = collect_by_doc_id(
        decontaminator.annotate(make_docs(spark, texts)),
        "n_words",
        "n_hit",
        "item_ids",
        "contaminated",
    )
    assert actual == [findings(text, items) for text in texts]


def test_hit_spans_locate_questions_and_answers_in_original_text(spark):
    benchmark_df = make_df(
        spark,
        [("q1", "Où est-il?", "In Port Town.")],
        "name STRING, question STRING, answer STRING",
    )
    decontaminator = Decontaminator(benchmark_df, "name", ["question", "answer"])
    docs = make_docs(
        spark, ["🙂🙂 -- Où  EST\nil ... voilà: in port, town", "il in port"]
    )
    (text, spans), (_, clean_doc_spans) = collect_by_doc_id(
        decontaminator.annotate(docs), "text", "hit_spans"
    )
    assert ([text[span.start : span.end] for span in spans], clean_doc_spans) == (
        ["Où  EST\nil", "in port, town"],
        [],
    )
    assert collect_by_doc_id(decontaminator.drop_contaminated(docs), "doc_id") == [1]


def test_empty_benchmark_keeps_all_documents(spark):
    decontaminator = Decontaminator(make_df(spark, [], "item_id INT, text STRING"))
    assert (
        collect_by_doc_id(
            decontaminator.drop_contaminated(make_docs(spark, EDGE_CASE_TEXTS)), "text"
        )
        == EDGE_CASE_TEXTS
    )
