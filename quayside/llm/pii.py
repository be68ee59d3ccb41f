"""Information-theoretic sanitisation of PII (Sánchez and Batet, 2016).

Masking an identifier is not enough if a co-occurring term, such as a surname, allows re-identification. Using
document frequencies as probabilities, an entity ``c`` has information content ``-log p(c)``, of which a term ``t``
reveals the pointwise mutual information (PMI), ``log p(c, t) / (p(c) p(t))``. The term's disclosure score is the
PMI divided by the information content, and is 1 if the term never occurs without the entity. Terms that reach a
threshold are masked wherever they occur, with or without the entity.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.frames import (
    map_slices,
    document_join_key,
    make_text_udf,
    text_of,
    unique_column_name,
    with_struct_fields,
)
from quayside.llm.identifiers import Mention, canonical_entity_name, find_identifiers
from quayside.llm.texts import (
    TextBatch,
    WordSpans,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
)
from quayside.operators.joins import lookup_join
from quayside.operators.pinning import MaterializedFrame, checkpoint, pin

PROTECTED = "protected"
GENERALISED = "generalised"
REMOVED = "removed"

_RESULT_SCHEMA = "pii_spans array<struct<kind: string, start: bigint, end: bigint>>, sanitised_text string"
# Tolerance so that floating-point error cannot prune a term that lies exactly on the frequency bound.
_ROUNDING_MARGIN = 1 + 1e-9


def _find_term_mentions(
    terms: WordSpans, term_kinds: Mapping[str, str]
) -> Iterable[tuple[int, Mention]]:
    """Yield the text index and mention for each occurrence of a term in ``term_kinds``."""
    vocabulary, codes = terms.lower_vocabulary
    kind_by_code = list(map(term_kinds.get, vocabulary.to_numpy(zero_copy_only=False)))
    for i in np.flatnonzero(np.array(list(map(bool, kind_by_code)), bool)[codes]):
        text_idx = terms.text_nos[i]
        offset = terms.texts.offsets[text_idx]
        yield text_idx, Mention(
            kind_by_code[codes[i]],
            int(terms.starts[i] - offset),
            int(terms.ends[i] - offset),
        )


def _document_terms(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, and the text index and term code of each distinct (text, term) pair."""
    terms = TextBatch.of(batch["text"]).terms()
    vocabulary, codes = terms.lower_vocabulary
    return vocabulary, *terms.tally(codes)[:2]


def _term_counts(batch: pa.RecordBatch) -> dict:
    vocabulary, _, codes = _document_terms(batch)
    return {"term": vocabulary, "n": np.bincount(codes, minlength=len(vocabulary))}


def _keyed_terms(batch: pa.RecordBatch) -> dict:
    vocabulary, text_indices, codes = _document_terms(batch)
    return {"key": batch["key"].take(text_indices), "term": vocabulary.take(codes)}


def _term_sets(terms: WordSpans) -> list[set[str]]:
    vocabulary, codes = terms.lower_vocabulary
    term_strings = vocabulary.to_numpy(zero_copy_only=False)[codes]
    return [set(term_strings[start:end]) for start, end in pairwise(terms.bounds)]


def _explode_terms(*columns: str) -> Column:
    return F.explode(F.split(F.concat_ws(" ", *columns), " ")).alias("term")


def _entity_counts(occurrences: DataFrame, merge_alike: bool) -> DataFrame:
    """Return each ``entity`` with its document frequency, ``n_entity``.

    With ``merge_alike``, entities that occur in exactly the same documents are deduplicated to one representative.
    """
    fingerprint = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "doc_no")) for seed in range(2))
    )
    entities = occurrences.groupBy("entity").agg(
        F.count("*").alias("n_entity"), fingerprint.alias("documents")
    )
    if merge_alike:
        entities = entities.groupBy("n_entity", "documents").agg(
            F.min("entity").alias("entity")
        )
    return entities.select("entity", "n_entity")


def _context_term_counts(texts: DataFrame, contexts: DataFrame) -> DataFrame:
    """Return each context ``term`` with its corpus-wide document frequency, ``n_term``.

    Terms that only occur inside entity mentions are excluded.
    """
    corpus_counts = map_slices(texts, _term_counts, "term string, n bigint")
    outer_terms = contexts.select(
        _explode_terms("outer_terms"), F.lit(0).alias("n_inner")
    )
    inner_terms = contexts.select(
        _explode_terms("inner_terms"), F.lit(1).alias("n_inner")
    )
    terms = corpus_counts.unionByName(
        outer_terms.union(inner_terms), allowMissingColumns=True
    ).groupBy("term")
    terms = terms.agg(F.sum("n").alias("n_term"), F.sum("n_inner").alias("n_inner"))
    return terms.where("n_inner IS NOT NULL AND n_inner < n_term").drop("n_inner")


@dataclass(frozen=True)
class Sanitiser:
    """Masks protected entities (all identifiers plus ``protected_terms``) and the terms that disclose them.

    A term is a lower-cased run of letters and digits. It co-occurs with an entity if both appear in the same
    document. Terms with a disclosure score of at least ``generalise_from`` are replaced by their ``broader_terms``
    entry or a class placeholder (number, name or term). Those that also reach ``remove_from`` are removed.

    By default one co-occurrence is enough, because the most common leak is a name that appears only once in the
    corpus, in a text with an address. A higher ``min_contexts`` requires that many texts with distinct term sets,
    which avoids masking rare words.
    """

    protected_terms: Sequence[str] = ()
    broader_terms: Mapping[str, str] = field(default_factory=dict)
    min_contexts: int = 1
    generalise_from: float = 0.97
    remove_from: float = 1.0

    def disclosures(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Return corpus-wide counts and ``disclosure`` for each (``term``, ``entity``) pair meeting ``min_contexts``.

        An entity that occurs in every document carries no information, so its disclosure scores are 0.
        """
        return self._disclosures(docs, text_col)

    def sanitise(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Add ``pii_spans`` (code point offsets, sorted by start) and ``sanitised_text``.

        A span's kind is an identifier kind, ``protected``, ``generalised`` or ``removed``. Null texts are treated as
        empty. Duplicate rows each count as a document and get the same result, which does not depend on ids.
        """
        spark = docs.sparkSession
        pairs = self._disclosures(
            docs, text_col, self.generalise_from, merge_alike=True
        )
        max_disclosures = pairs.groupBy("term").agg(
            F.max("disclosure").alias("disclosure")
        )
        kind = F.when(F.col("disclosure") >= self.remove_from, REMOVED).otherwise(
            GENERALISED
        )
        risky_terms = pin(
            max_disclosures.where(F.col("disclosure") >= self.generalise_from).select(
                "term", kind.alias("kind")
            )
        )
        if not risky_terms.can_broadcast:
            return self._sanitise_by_join(docs, risky_terms, id_col, text_col)
        term_kinds = spark.sparkContext.broadcast(dict(risky_terms.rows.collect()))
        return with_struct_fields(
            docs,
            make_text_udf(
                spark, lambda texts: self._mask(texts, term_kinds.value), _RESULT_SCHEMA
            )(text_col),
        )

    def _disclosures(
        self,
        docs: DataFrame,
        text_col: str,
        min_disclosure: float = 0,
        merge_alike: bool = False,
    ) -> DataFrame:
        """Compute :meth:`disclosures`, pruning pairs whose term is too frequent to reach ``min_disclosure``.

        Since ``n_both <= n_entity``, reaching it requires
        ``n_term <= n_entity * (n_docs / n_entity) ** (1 - min_disclosure)``, so a threshold of 0 prunes nothing.

        Entities that occur in exactly the same documents give each term the same score. ``merge_alike`` keeps one
        representative, so that a document such as a contact directory does not cross join every name and address.
        """
        texts = docs.select(text_of(text_col).alias("text"))
        n_docs = docs.count()
        contexts = map_slices(
            texts,
            self._contexts,
            "entities array<string>, outer_terms string, inner_terms string",
        )
        contexts = checkpoint(
            contexts.withColumn("doc_no", F.monotonically_increasing_id())
        )
        occurrences = contexts.select(
            "doc_no", F.md5("outer_terms").alias("wording"), "entities"
        )
        occurrences = occurrences.select(
            "doc_no", "wording", F.explode("entities").alias("entity")
        )
        occurrences = pin(
            lookup_join(occurrences, _entity_counts(occurrences, merge_alike), "entity")
        )

        max_n_term = (
            F.col("n_entity")
            * (n_docs / F.col("n_entity")) ** (1 - min_disclosure)
            * _ROUNDING_MARGIN
        )
        global_max_n_term = occurrences.rows.agg(F.max(max_n_term)).first()[0] or 0
        terms = _context_term_counts(texts, contexts).where(
            F.col("n_term") <= global_max_n_term
        )
        candidates = lookup_join(
            contexts.select("doc_no", _explode_terms("outer_terms", "inner_terms")),
            terms,
            "term",
        )

        pairs = candidates.join(occurrences.join_side, "doc_no").where(
            F.col("n_term") <= max_n_term
        )
        pairs = pairs.groupBy("term", "entity", "n_entity", "n_term")
        pairs = pairs.agg(
            F.count("*").alias("n_both"),
            F.count_distinct("wording").alias("n_contexts"),
        )
        pairs = pairs.where(F.col("n_contexts") >= self.min_contexts)

        undisclosed_ratio = F.try_divide(
            F.log(F.col("n_term") / F.col("n_both")), F.log(n_docs / F.col("n_entity"))
        )
        pair_counts = pairs.select(
            "term", "entity", "n_both", "n_contexts", "n_entity", "n_term"
        )
        return pair_counts.withColumn("disclosure", F.zeroifnull(1 - undisclosed_ratio))

    def _sanitise_by_join(
        self,
        docs: DataFrame,
        risky_terms: MaterializedFrame,
        id_col: str,
        text_col: str,
    ) -> DataFrame:
        """Sanitise by joining each document to its own risky terms, for when the full set is too large to broadcast."""
        join_key = document_join_key(id_col, text_col).alias("key")
        risky_col = unique_column_name(docs, "_risky")
        texts = docs.select(join_key, text_of(text_col).alias("text"))
        terms = map_slices(
            texts,
            _keyed_terms,
            f"key {texts.schema['key'].dataType.simpleString()}, term string",
        )
        risky_by_doc = (
            lookup_join(terms, risky_terms, "term")
            .groupBy("key")
            .agg(F.collect_set(F.struct("term", "kind")).alias(risky_col))
        )
        joined_df = docs.select(join_key, F.struct("*").alias("row")).join(
            pin(risky_by_doc).join_side, "key", "left"
        )

        def mask(strings: pa.Array, term_lists: pa.Array) -> pa.Array:
            return self._mask(
                strings,
                {
                    entry["term"]: entry["kind"]
                    for entry in term_lists.flatten().to_pylist()
                },
            )

        masked = make_text_udf(docs.sparkSession, mask, _RESULT_SCHEMA)(
            text_col, risky_col
        )
        return with_struct_fields(joined_df.select("row.*", risky_col), masked).drop(
            risky_col
        )

    def _mentions(
        self, strings: pa.Array, risky_terms: Mapping[str, str]
    ) -> tuple[list[bytes], list[list[Mention]]]:
        """Return each text as bytes, and its mentions sorted by start. Terms overlapping an identifier are skipped."""
        texts = strings.cast(pa.large_binary()).to_pylist()
        identifiers = [find_identifiers(text) for text in texts]
        mentions_by_start = [{} for _ in texts]
        if risky_terms or self.protected_terms:
            terms = TextBatch.of(strings).terms()
            for term_kinds in filter(
                None,
                [
                    risky_terms,
                    {term.lower(): PROTECTED for term in self.protected_terms},
                ],
            ):
                for text_idx, mention in _find_term_mentions(
                    terms.outside(*_mention_offsets(terms.texts, identifiers)),
                    term_kinds,
                ):
                    mentions_by_start[text_idx][mention.start] = mention
        merged = (
            [*id_mentions, *term_mentions.values()]
            for id_mentions, term_mentions in zip(identifiers, mentions_by_start)
        )
        return texts, [
            sorted(mentions, key=lambda mention: mention.start) for mentions in merged
        ]

    def _contexts(self, batch: pa.RecordBatch) -> dict:
        """Return one row per text with entities: the entities, the terms outside their mentions, and all other terms.

        Terms are stored as space-delimited strings, which are more compact than arrays.
        """
        texts, mentions = self._mentions(batch["text"], {})
        matched_indices = [
            i for i, text_mentions in enumerate(mentions) if text_mentions
        ]
        terms = TextBatch.of(
            batch["text"].take(pa.array(matched_indices, pa.int64()))
        ).terms()
        outer_terms = _term_sets(
            terms.outside(
                *_mention_offsets(terms.texts, [mentions[i] for i in matched_indices])
            )
        )
        entities = [
            sorted(
                {canonical_entity_name(texts[i], mention) for mention in mentions[i]}
            )
            for i in matched_indices
        ]
        return {
            "entities": pa.array(entities, pa.list_(pa.string())),
            "outer_terms": pa.array(
                [" ".join(sorted(term_set)) for term_set in outer_terms], pa.string()
            ),
            "inner_terms": pa.array(
                map(" ".join, map(set.difference, _term_sets(terms), outer_terms)),
                pa.string(),
            ),
        }

    def _mask(self, strings: pa.Array, risky_terms: Mapping[str, str]) -> pa.Array:
        texts, mentions = self._mentions(strings, risky_terms)
        text_batch = TextBatch.of(strings)
        counts = [len(text_mentions) for text_mentions in mentions]
        starts, ends = _mention_offsets(text_batch, mentions)
        text_indices = np.arange(len(texts)).repeat(counts)
        spans = to_struct_array(
            kind=pa.array(
                [
                    mention.kind
                    for text_mentions in mentions
                    for mention in text_mentions
                ],
                pa.string(),
            ),
            start=text_batch.characters_before(starts, text_indices),
            end=text_batch.characters_before(ends, text_indices),
        )
        sanitised = pa.array(map(self._rewritten, texts, mentions), pa.string())
        return to_struct_array(
            pii_spans=to_list_array(lengths_to_offsets(counts), spans),
            sanitised_text=sanitised,
        )

    def _rewritten(self, text: bytes, mentions: list[Mention]) -> bytes:
        """Replace the mentions in a text. Overlapping mentions are merged and use the first one's replacement."""
        parts, cursor = [], 0
        for kind, start, end in mentions:
            if start >= cursor:
                parts += (
                    text[cursor:start],
                    self._replacement(kind, text[start:end].decode()).encode(),
                )
            cursor = max(cursor, end)
        return b"".join([*parts, text[cursor:]])

    def _replacement(self, kind: str, mention_text: str) -> str:
        if kind != GENERALISED:
            return "" if kind == REMOVED else f"[{kind}]"
        placeholder = (
            "[number]"
            if mention_text.isdigit()
            else "[name]" if mention_text[0].isupper() else "[term]"
        )
        return self.broader_terms.get(mention_text.lower(), placeholder)


def _mention_offsets(
    texts: TextBatch, mentions: list[list[Mention]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of all mentions within the batch's data buffer."""
    spans = [
        (base + start, base + end)
        for base, text_mentions in zip(texts.offsets, mentions)
        for _, start, end in text_mentions
    ]
    return tuple(np.array(spans, np.int64).reshape(-1, 2).T)
