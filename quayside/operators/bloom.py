"""A blocked Bloom filter stored as a DataFrame, so that its size is not limited by one machine's memory.

All bits for a value fall in one 64-bit word (Putze, Sanders and Singler, 2007), so building is a ``bit_or``
aggregation by word and probing is a single join. With four values per word, the false positive rate is about 0.4%.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.joins import lookup_join

_VALUES_PER_WORD = 4
_BITS_PER_VALUE = 6
_MIN_WORDS = 1024


def _with_bloom_bits(df: DataFrame, column: str, n_words: int) -> DataFrame:
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(_bit_hash, {6 * n}) & 63))"
        for n in range(_BITS_PER_VALUE)
    )
    word_no = F.pmod(F.xxhash64(column), n_words)
    hashed_df = df.withColumns(
        {"word_no": word_no, "_bit_hash": F.xxhash64(F.lit(1), column)}
    )
    return hashed_df.withColumn("_bits", F.expr(mask_sql))


@dataclass(frozen=True)
class BloomTable:
    """A Bloom filter of ``n_words`` words, stored sparsely as one (``word_no``, ``word``) row per non-zero word."""

    words: DataFrame
    n_words: int

    @classmethod
    def build(cls, df: DataFrame, column: str) -> BloomTable:
        """Build a filter from the non-null values of a column, using about three stored bytes per distinct value."""
        values_df = df.select(column).dropna()
        n_distinct = values_df.agg(F.approx_count_distinct(column)).first()[0]
        n_words = max(n_distinct // _VALUES_PER_WORD, _MIN_WORDS)
        words = (
            _with_bloom_bits(values_df, column, n_words)
            .groupBy("word_no")
            .agg(F.bit_or("_bits").alias("word"))
        )
        return cls(words.sortWithinPartitions("word_no"), n_words)

    def probe(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add the boolean ``output_col``, which is false only if the column's value is definitely not in the filter."""
        joined_df = lookup_join(
            _with_bloom_bits(df, column, self.n_words), self.words, "word_no", "left"
        )
        return joined_df.select(
            *df.columns, F.expr("(word & _bits) <=> _bits").alias(output_col)
        )
