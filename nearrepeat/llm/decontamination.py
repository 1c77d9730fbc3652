"""Search of documents for benchmark passages with the Wu-Manber method, over words.

Every ten consecutive words of a benchmark item make a window; a shorter item is
one window. A table says, for the last two words under the search position, how
far the search may skip without missing a window. Where it may not skip, the
windows that end in these two words are compared word by word. All texts of a
batch are searched at once, each from several starting points.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearrepeat.llm.textarrays import Runs, covered, mixed, runs, slices

WINDOW_WORDS = 10
SEPARATORS = bytes(b for b in range(128) if not (chr(b).isdigit() or chr(b).isalpha() and chr(b).islower()))
STRETCH = 256
#: Benchmark text searched for in one pass; its tables take about nine bytes a character. A larger benchmark takes more passes.
BLOCK_CHARACTERS = 10_000_000


def lower_words(texts: pa.Array) -> Runs:
    return runs(texts, SEPARATORS, lower=True)


class Windows:
    """Windows of one length in a run of words, with the tables that find them."""

    def __init__(self, words: np.ndarray, starts: np.ndarray, length: int, items: np.ndarray):
        self.length, self.block = length, min(2, length)
        ends = self._blocks(words, starts + length - 1)
        order = np.argsort(ends, kind="stable")
        self.words, self.starts, self.items, self.ends = words, starts[order], items[order], ends[order]
        self.mask = np.uint64((1 << max(16, (8 * min(len(words), length * len(starts))).bit_length())) - 1)
        self.shift = np.full(int(self.mask) + 1, length - self.block + 1, np.uint8)
        for at in range(self.block - 1, length):
            np.minimum.at(self.shift, self._blocks(words, starts + at) & self.mask, length - 1 - at)

    def _blocks(self, codes: np.ndarray, at: np.ndarray) -> np.ndarray:
        return mixed(codes[at] * np.uint64(3) + codes[at - 1]) if self.block == 2 else codes[at]

    def find(self, text: Runs) -> tuple[np.ndarray, np.ndarray]:
        """First word and window of each occurrence."""
        lengths = np.maximum(text.counts - self.length + 1, 0)
        stretches = -(-lengths // STRETCH)
        nth = np.arange(stretches.sum()) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        at = np.repeat(text.first[:-1] + self.length - 1, stretches) + nth * STRETCH
        last = np.minimum(at + STRETCH, np.repeat(text.first[1:], stretches)) - 1
        found: list[np.ndarray] = []
        while len(at):
            skip = self.shift[self._blocks(text.codes, at) & self.mask]
            found.append(at[skip == 0])
            at = at + np.maximum(skip, 1)
            on = at <= last
            at, last = at[on], last[on]
        at = np.concatenate(found) if found else np.zeros(0, np.int64)
        blocks = self._blocks(text.codes, at)
        low, high = np.searchsorted(self.ends, blocks), np.searchsorted(self.ends, blocks, side="right")
        tries = high - low
        at, which = np.repeat(at, tries), np.arange(tries.sum()) + np.repeat(low - np.cumsum(tries) + tries, tries)
        for back in range(self.length):
            same = text.codes[at - back] == self.words[self.starts[which] + self.length - 1 - back]
            at, which = at[same], which[same]
        return at - self.length + 1, which


def windows_of(items: list[tuple[str | None, str | None]]) -> tuple[list[Windows], list[str | None]]:
    """The windows of (id, text) items by length, and the ids they refer to."""
    text = lower_words(pa.array([t for _, t in items], pa.string()))
    out = []
    for length in range(1, WINDOW_WORDS + 1):
        if length < WINDOW_WORDS:
            at = text.first[:-1][text.counts == length]
        else:
            at = text.windows(WINDOW_WORDS)[0]
        if len(at):
            out.append(Windows(text.codes, at, length, text.rows[at]))
    return out, [i for i, _ in items]


def blocks_of(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[tuple[list[Windows], list[str | None]]]:
    """The benchmark in blocks of bounded size; usually there is one."""
    items = benchmark.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // BLOCK_CHARACTERS + 1
    for i in range(blocks):
        yield windows_of([tuple(r) for r in items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == i).collect()])


def occurrences(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Which words of each document lie in benchmark windows, and of which items.

    Returns ``id_col``, ``n_words``, ``hit_words`` (positions, ascending) and
    ``items`` (ids as text, sorted), one row per document. Only the named columns
    are read. A null text has no words; items without words are never found, and an
    item with a null id marks words but isn't named.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("code"))

    def search(windows: list[Windows], names: list[str | None]):
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                text = lower_words(batch.column("text"))
                n, rows = len(text.counts), text.rows
                hit, items = np.zeros(len(rows), bool), [set() for _ in range(n)]
                for w in windows:
                    at, which = w.find(text)
                    hit |= covered(at, w.length, len(rows))
                    for row, item in set(zip(rows[at].tolist(), w.items[which].tolist())):
                        if names[item] is not None:
                            items[row].add(names[item])
                at = np.flatnonzero(hit)
                bounds = np.searchsorted(at, text.first)
                positions = at - text.first[rows[at]]
                yield pa.record_batch({
                    "id": batch.column("id"), "code": batch.column("code"), "n_words": text.counts,
                    "hit_words": pa.ListArray.from_arrays(bounds.astype(np.int32), positions),
                    "items": pa.array([sorted(i) for i in items], pa.list_(pa.string()))})
        return texts.mapInArrow(find, f"id {kind}, code long, n_words long, hit_words array<long>, items array<string>")

    parts = [search(*block) for block in blocks_of(benchmark, item_col, item_text_col)]
    if len(parts) == 1:
        return parts[0].drop("code").withColumnRenamed("id", id_col)
    together = lambda c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c)
    found = reduce(DataFrame.union, parts).groupBy("id", "code", "n_words").agg(
        together("hit_words"), together("items"), (F.count("*") / len(parts)).cast("int").alias("rows"))
    # Rows with equal ids and texts have one result, which each of them gets.
    return found.withColumn("row", F.explode(F.sequence(F.lit(1), "rows"))).select(F.col("id").alias(id_col), "n_words", "hit_words", "items")


def keep_clean(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The documents without any benchmark window, with all their columns as they were."""
    def without(windows: list[Windows]):
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, text_col):
                text = lower_words(batch.column(text_col))
                clean = np.ones(batch.num_rows, bool)
                for w in windows:
                    clean[text.rows[w.find(text)[0]]] = False
                yield batch.filter(pa.array(clean))
        return keep

    for windows, _ in blocks_of(benchmark, item_col, item_text_col):
        docs = docs.mapInArrow(without(windows), docs.schema)
    return docs
