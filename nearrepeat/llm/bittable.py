"""A set of 64-bit keys as a table of bits with a fixed size, small enough to send to every task.

Two keys may share a bit, so a key that isn't in the set can be taken for one that is,
never the other way round. It serves to leave rows out early that a later step would.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearrepeat.llm.textarrays import mixed

TABLE_BITS = 27


def positions(keys: np.ndarray) -> np.ndarray:
    return (mixed(keys) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def words_of(keys: np.ndarray) -> pa.RecordBatch:
    """The table's 64-bit words that the keys set bits in: ``word``, ``bits``."""
    at = np.unique(positions(keys))
    word, start = np.unique(at >> 6, return_index=True)
    bits = np.left_shift(np.uint64(1), (at & 63).astype(np.uint64))
    return pa.record_batch({"word": word, "bits": (np.bitwise_or.reduceat(bits, start) if len(at) else bits).view(np.int64)})


def joined(words: DataFrame) -> np.ndarray:
    """The table of rows (word, bits); 16 MB come to the driver at most twice over."""
    found = words.groupBy("word").agg(F.expr("bit_or(bits)").alias("bits")).toArrow()
    table = np.zeros(1 << (TABLE_BITS - 6), np.uint64)
    table[found.column("word").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return table


def table_of(rows: DataFrame, key: str) -> np.ndarray:
    """The table of all values of a column of 64-bit integers."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield words_of(batch.column(0).to_numpy().view(np.uint64))

    return joined(rows.select(key).mapInArrow(add, "word long, bits long"))


def in_table(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = positions(keys)
    return (table[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool)
