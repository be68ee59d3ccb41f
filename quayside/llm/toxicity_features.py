"""Dense feature extraction for the toxicity model."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.texts import (
    LOWER,
    SENTENCE_MARK,
    SYMBOL,
    UPPER,
    TextBatch,
    WordSpans,
    byte_class,
    coverage_mask,
    grouped_max,
    safe_divide,
)

# Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = (
    "you your yours yourself u ur "
    "du dich dir dein deine euch "
    "tu toi ton tes vous votre "
    "tú tus usted ustedes vosotros"
).split()

# Leetspeak characters used to evade filters, and the letters they replace.
_LOOKALIKES = b"013457@$"
_LETTERS_MEANT = b"oieastas"
_IS_LOOKALIKE = byte_class(b"[" + _LOOKALIKES + b"]")
_LOOKALIKE_TO_LETTER = np.frombuffer(
    bytes.maketrans(_LOOKALIKES, _LETTERS_MEANT), np.uint8
)

_STEM_LENGTHS = range(3, 8)
_WEIGHT_THRESHOLDS = (0.3, 0.6, 0.85)
_CONTEXT_WINDOW_WORDS = 3


def deobfuscate_terms(texts: TextBatch) -> tuple[WordSpans, np.ndarray]:
    """Decode leetspeak that precedes a letter. Return the terms and a byte mask of leetspeak and censoring asterisks."""
    before_letter = np.append(texts.kinds[1:] <= UPPER, False)[: len(texts.data)]
    before_letter[texts.offsets[texts.offsets > 0] - 1] = False
    is_leet = texts.mask(_IS_LOOKALIKE) & before_letter
    decoded = texts.byte_values.copy()
    decoded[is_leet] = _LOOKALIKE_TO_LETTER[decoded[is_leet]]
    is_censored = (decoded == ord("*")) & before_letter
    return (
        TextBatch(decoded.tobytes(), texts.offsets).words(texts.in_term | is_leet),
        is_leet | is_censored,
    )


def lexicon_keys(vocabulary: pa.Array) -> list[pa.Array]:
    """Return the lookup keys for each term: the term itself and prefixes of several lengths, ending in a hyphen."""
    stems = (pc.utf8_slice_codeunits(vocabulary, 0, length) for length in _STEM_LENGTHS)
    return [vocabulary, *(pc.binary_join_element_wise(stem, "", "-") for stem in stems)]


def _lexicon_features(terms: WordSpans, weights: np.ndarray) -> list[np.ndarray]:
    """Compute the hit count and density at each weight threshold, and the weights of the top two distinct terms."""
    n_texts = len(terms.texts)
    hits = np.flatnonzero(weights)
    text_ids = terms.text_nos[hits]
    hit_weights = weights[hits]
    codes = terms.lower_vocabulary[1][hits]
    counts = [
        np.bincount(text_ids[hit_weights >= threshold], minlength=n_texts)
        for threshold in _WEIGHT_THRESHOLDS
    ]

    distinct_hits = np.unique(text_ids << 32 | codes, return_index=True)[1]
    ranked = distinct_hits[
        np.lexsort((-hit_weights[distinct_hits], text_ids[distinct_hits]))
    ]
    runners_up = ranked[np.diff(text_ids[ranked], prepend=-1) == 0]
    top_weights = [
        grouped_max(n_texts, text_ids[indices], hit_weights[indices])
        for indices in (ranked, runners_up)
    ]
    return [
        *counts,
        *(safe_divide(count, terms.counts) for count in counts),
        *top_weights,
    ]


def _second_person_features(terms: WordSpans, weights: np.ndarray) -> list[np.ndarray]:
    """Compute the density of second-person pronouns and the total weight of lexicon hits in their context windows."""
    vocabulary, codes = terms.lower_vocabulary
    is_pronoun = pc.is_in(vocabulary, pa.array(SECOND_PERSON_PRONOUNS)).to_numpy(
        zero_copy_only=False
    )[codes]
    pronouns = np.flatnonzero(is_pronoun)
    text_ids = terms.text_nos[pronouns]
    starts = np.maximum(pronouns - _CONTEXT_WINDOW_WORDS, terms.bounds[text_ids])
    in_window = coverage_mask(
        len(terms),
        starts,
        np.minimum(pronouns + _CONTEXT_WINDOW_WORDS + 1, terms.bounds[text_ids + 1]),
    )
    return [
        safe_divide(terms.total(is_pronoun), terms.counts),
        terms.total(weights * in_window),
    ]


def _style_features(
    texts: TextBatch, n_terms: np.ndarray, is_obfuscated: np.ndarray
) -> list[np.ndarray]:
    """Compute the rates of uppercase letters, punctuation, exclamation marks, obfuscation and letter elongation."""
    counts = texts.kind_counts()
    values = texts.byte_values
    is_repeat = np.diff(values, prepend=np.uint8(0)) == 0
    is_repeat[texts.offsets[texts.offsets < len(values)]] = False
    is_elongated = is_repeat & np.roll(is_repeat, 1) & (texts.kinds <= UPPER)
    return [
        safe_divide(counts[UPPER], counts[UPPER] + counts[LOWER]),
        safe_divide(counts[SENTENCE_MARK] + counts[SYMBOL], counts.sum(0)),
        *(
            safe_divide(texts.count(mask), n_terms)
            for mask in (values == ord("!"), is_obfuscated, is_elongated)
        ),
    ]


def dense_features(
    strings: pa.Array, keys: pa.Array, weights: np.ndarray, lexicon_ids: np.ndarray
) -> np.ndarray:
    """Return one feature row per text. ``weights`` has one row per lexicon, and ``lexicon_ids`` selects each text's."""
    texts = TextBatch.of(strings)
    terms, is_obfuscated = deobfuscate_terms(texts)
    vocabulary, codes = terms.lower_vocabulary
    padded_weights = np.pad(weights, [(0, 0), (0, 1)])
    key_ids = [
        pc.index_in(variant, keys).fill_null(len(keys)).to_numpy()
        for variant in lexicon_keys(vocabulary)
    ]
    term_weights = padded_weights[:, key_ids].max(1)[lexicon_ids[terms.text_nos], codes]
    term_features = _lexicon_features(terms, term_weights) + _second_person_features(
        terms, term_weights
    )
    return np.column_stack(
        [
            terms.counts,
            *term_features,
            *_style_features(texts, terms.counts, is_obfuscated),
        ]
    )
