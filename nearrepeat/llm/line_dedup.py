"""Removal of lines that repeat across a corpus, word for word or nearly so.

Equal lines form a class, however short they are. Classes of longer lines are
linked in two ways. Their sets of eight-character shingles are compared by MinHash:
bands with high recall bring similar lines together, and the texts that share a band are
compared exactly. Lines that differ in one word have half of their words in common at the
beginning or the end; those that do are compared with each word masked in turn.
Union-find gathers linked lines into components. Of each component the first line
stays, by document id and line number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearrepeat.llm import groups, minhash
from nearrepeat.llm.bittable import in_table, table_of
from nearrepeat.llm.near_duplicates import BLOCK, exact_links
from nearrepeat.llm.textarrays import BYTE_BASE, WORD_BASE, mixed, powers, runs, slices, span_codes
from nearrepeat.operators.components import components, stored
from nearrepeat.session import new_run_dir

SHINGLE_CHARACTERS = 8
#: In shorter lines a small change is a large part of the line, so only equal ones count as repeats.
LEAST_CHARACTERS = 20
SIMILARITY = 0.85
#: Ten bands of five find a pair at the limit with a probability of 0.997.
HASHES, ROWS_PER_BAND = 50, 5
CACHED_CHARACTERS = 1 << 15
#: Two lines that differ in one word are alike if it takes at most one part in so many of either.
PARTS_PER_WORD = 4


class Lines:
    """The lines of some texts that have a word, and their words."""

    def __init__(self, texts: list[str | None]):
        texts = [t or "" for t in texts]
        self.characters = np.frombuffer("\n".join(texts).encode("utf-32-le"), np.uint32)
        breaks = np.flatnonzero(self.characters == 10)
        self.starts = np.concatenate([[0], breaks + 1])
        self.ends = np.append(breaks, len(self.characters))
        heads = np.cumsum([0] + [len(t) + 1 for t in texts])
        self.rows = np.searchsorted(heads, self.starts, side="right") - 1
        self.numbers = np.arange(len(self.starts)) - np.searchsorted(self.starts, heads)[self.rows]
        inside = np.zeros(len(self.characters) + 2, bool)
        inside[1:-1] = (self.characters != 32) & ((self.characters < 9) | (self.characters > 13))
        self.word_starts = np.flatnonzero(inside[1:] & ~inside[:-1])
        self.word_ends = np.flatnonzero(inside[:-1] & ~inside[1:])
        self.keep(np.searchsorted(self.word_starts, self.ends) > np.searchsorted(self.word_starts, self.starts))

    def keep(self, which: np.ndarray) -> None:
        self.starts, self.ends, self.rows, self.numbers = (x[which] for x in (self.starts, self.ends, self.rows, self.numbers))

    @property
    def long(self) -> np.ndarray:
        """Which lines are long enough to be compared with lines that are not equal."""
        return self.ends - self.starts >= LEAST_CHARACTERS

    def codes(self) -> np.ndarray:
        return span_codes(self.characters, self.starts, self.ends, BYTE_BASE).view(np.int64)

    def halves(self) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the first and the last half of each line's words, and the lines they belong to.

        A line with an even number of words also has those of the next shorter line.
        """
        words = span_codes(self.characters, self.word_starts, self.word_ends, BYTE_BASE)
        first, end = np.searchsorted(self.word_starts, self.starts), np.searchsorted(self.word_starts, self.ends)
        keys, lines = [], []
        for half, which in (((end - first) // 2, end > first), ((end - first) // 2 - 1, (end - first) % 2 == 0)):
            at = np.flatnonzero(which & (half > 0))
            for side, start in enumerate((first[at], end[at] - half[at])):
                keys.append(mixed(span_codes(words, start, start + half[at], WORD_BASE) + np.uint64(side)))
                lines.append(at)
        return np.concatenate(keys).view(np.int64), np.concatenate(lines)

    def text(self, i: int) -> str:
        return self.characters[self.starts[i]:self.ends[i]].tobytes().decode("utf-32-le")

    def shingles(self, kind: type) -> np.ndarray:
        """A code for the shingle at each character, those across line ends included."""
        n = max(0, len(self.characters) - SHINGLE_CHARACTERS + 1)
        codes = np.zeros(n, kind)
        for i in range(SHINGLE_CHARACTERS):
            codes = codes * kind(BYTE_BASE & 0xFFFFFFFF) + self.characters[i:i + n]
        return codes

    def minima(self) -> np.ndarray:
        """The lines' MinHash values; every line is at least a shingle long."""
        codes = self.shingles(np.uint32)
        codes = (codes ^ (codes >> np.uint32(15))) * np.uint32(0x846CA68B)
        codes = codes ^ (codes >> np.uint32(16))
        keys, factors = minhash.functions(HASHES)
        out = np.empty((len(self.starts), HASHES), np.uint32)
        last = self.ends - SHINGLE_CHARACTERS + 1  # after a line's last shingle
        i = 0
        while i < len(out):
            # A block of lines fits the processor's cache, where fifty passes over it cost little.
            j = max(i + 1, int(np.searchsorted(last, self.starts[i] + CACHED_CHARACTERS)))
            block = codes[self.starts[i]:last[j - 1]]
            edges = (np.column_stack([self.starts[i:j], last[i:j]]) - self.starts[i]).ravel()[:-1]
            hashed = np.empty_like(block)
            for k in range(HASHES):
                np.bitwise_xor(block, keys[k], out=hashed)
                np.multiply(hashed, factors[k], out=hashed)
                out[i:j, k] = np.minimum.reduceat(hashed, edges)[::2]
            i = j
        return out


def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        lines = Lines(batch.column("text").to_pylist())
        long, ids, numbers, codes = lines.long, batch.column("id").take(pa.array(lines.rows)), lines.numbers, lines.codes()
        # Equal lines have the same keys, so the first one of a slice stands for all of them.
        first = np.zeros(len(codes), bool)
        first[np.unique(codes, return_index=True)[1]] = True
        long &= first
        lines.keep(long)
        keys = minhash.band_keys(lines.minima(), ROWS_PER_BAND)
        halves, at = lines.halves()
        yield pa.record_batch({
            "id": ids, "line": numbers, "code": codes,
            "bands": lists(keys.ravel(), long * keys.shape[1]),
            "halves": lists(halves[np.argsort(at, kind="stable")], spread(np.bincount(at, minlength=len(lines.rows)), long))})


def spread(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The values at the marked places, and 0 at the others."""
    out = np.zeros(len(places), np.int64)
    out[places] = values
    return out


def lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), values)


def line_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each line in a column of lines."""
    lines = Lines(column.to_pylist())
    sizes = lines.ends - lines.starts - SHINGLE_CHARACTERS + 1
    at = np.repeat(lines.starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    return minhash.distinct_sets(np.repeat(lines.rows, sizes), mixed(lines.shingles(np.uint64)[at]), len(column))


def masked_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Codes of each line with one word masked, or with a mask between two words.

    Lines share one if a word was replaced, added or left out.
    """
    for batch in slices(batches):
        words = runs(batch.column("text"))
        n, first, counts = len(words.codes), words.first, words.counts
        up, down = powers(WORD_BASE, n + 1), powers(pow(WORD_BASE, -1, 1 << 64), n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(words.codes * up[:n], out=sums[1:])
        sizes = np.diff(words.bounds)[words.rows]
        at = np.flatnonzero(PARTS_PER_WORD * (words.ends - words.starts) <= sizes)
        gap_rows = np.repeat(np.arange(len(counts)), counts + 1)
        gaps = np.arange(len(gap_rows)) - gap_rows
        rows = np.concatenate([words.rows[at], gap_rows])
        before = sums[np.concatenate([at, gaps])] - sums[first[rows]]
        after = np.concatenate([sums[first[words.rows[at] + 1]] - sums[at + 1],
                                (sums[first[gap_rows + 1]] - sums[gaps]) * np.uint64(WORD_BASE)])
        place = np.concatenate([at, gaps]) - first[rows]
        keys = mixed(mixed((before + after) * down[first[rows]]) + place.astype(np.uint64))
        yield pa.record_batch({"key": keys.view(np.int64), "code": batch.column("id").take(pa.array(rows))})


def star_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links from the first code of each key to the others, from rows sorted by both."""
    held_key, held_code = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        key, code = batch.column("key").to_numpy(), batch.column("code").to_numpy()
        new = np.ones(len(key), bool)
        new[1:] = key[1:] != key[:-1]
        firsts = code[new]
        if key[0] == held_key:
            firsts[0] = held_code
        first = firsts[np.cumsum(new) - 1]
        held_key, held_code = key[-1], first[-1]
        linked = first != code
        yield pa.record_batch({"a": first[linked], "b": code[linked]})


def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The codes that share a key with others, by ``bucket``, from rows sorted by key and code.

    Similar lines share several keys. Keys with the same codes are one bucket, unless
    their rows lie in several batches.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        key, code = batch.column("key").to_numpy(), batch.column("code").to_numpy()
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (code[1:] != code[:-1])
        key, code = key[new], code[new]
        starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        sizes = np.diff(np.append(starts, len(key)))
        bucket = mixed(np.add.reduceat(mixed(code.view(np.uint64)), starts)).view(np.int64)
        bucket[[0, -1]] = key[[0, -1]]  # more of these may be in the batches before and after
        shared = sizes > 1
        shared[[0, -1]] = True
        kept = np.repeat(shared, sizes)
        yield pa.record_batch({"bucket": np.repeat(bucket, sizes)[kept], "id": code[kept]})


def repeated_lines(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   similarity: float = SIMILARITY) -> DataFrame:
    """The lines to remove, each with the line that stays for it.

    Returns ``id_col``, ``line`` (from 0), ``kept_id`` and ``kept_line``. Only the two
    named columns are read; ids are integers. Texts that are null or have no id lose
    nothing; rows that repeat an id are one document.
    """
    run = new_run_dir(spark, "repeated-lines")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    lines = stored(spark, texts.mapInArrow(
        sign, "id long, line long, code long, bands array<long>, halves array<long>"), f"{run}/lines")

    def sharing(keys: DataFrame) -> DataFrame:
        return keys.repartition("key").sortWithinPartitions("key", "code").mapInArrow(star_links, "a long, b long")

    banded = stored(spark, lines.select("code", F.explode("bands").alias("key")).repartition("key").sortWithinPartitions(
        "key", "code").mapInArrow(buckets, "bucket long, id long").distinct(), f"{run}/buckets")
    half_equal = sharing(lines.select("code", F.explode("halves").alias("key"))).select(F.explode(F.array("a", "b")).alias("id"))

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = Lines(batch.column("text").to_pylist())
            found.keep(found.long)
            codes, at = np.unique(found.codes(), return_index=True)
            wanted_here = in_table(sent.value, codes.view(np.uint64))  # the texts of the others stay where they are
            codes, at = codes[wanted_here], at[wanted_here]
            yield pa.record_batch({"id": codes, "text": pa.array([found.text(i) for i in at], pa.string())})

    wanted = stored(spark, banded.select("id").union(half_equal).distinct(), f"{run}/wanted")
    sent = spark.sparkContext.broadcast(table_of(wanted, "id"))
    own = stored(spark, texts.mapInArrow(members, "id long, text string").join(
        wanted.hint("merge"), "id").dropDuplicates(["id"]), f"{run}/members")
    similar = groups.in_blocks(banded.join(own, "id").select("bucket", "id", "text"), "bucket", "id", BLOCK).mapInArrow(
        exact_links(round(100 * similarity), line_sets, ["bucket", "lo", "hi"]), "a long, b long")
    edited = sharing(own.mapInArrow(masked_lines, "key long, code long"))
    found = components(spark, similar.union(edited), f"{run}/components").select(F.col("node").alias("code"), "component")
    classes = lines.groupBy("code").agg(F.min(F.struct("id", "line")).alias("first")).join(found, "code", "left").select(
        "code", "first", F.coalesce("component", "code").alias("component"))
    firsts = classes.groupBy("component").agg(F.min("first").alias("kept"))
    kept = classes.join(firsts, "component").select("code", "kept")
    return lines.select("code", "id", "line").join(kept, "code").where(F.struct("id", "line") != F.col("kept")).select(
        F.col("id").alias(id_col), "line", F.col("kept.id").alias("kept_id"), F.col("kept.line").alias("kept_line"))


def without_lines(docs: DataFrame, removed: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without the removed lines (``id_col``, ``line``); other columns stay as they were."""
    gone = removed.groupBy(F.col(id_col).alias("removed_from")).agg(F.collect_set("line").alias("removed_lines"))
    names = docs.columns
    place, text_place = len(names), names.index(text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_place).to_pylist()
            for i, lines in enumerate(batch.column(place + 1).to_pylist()):
                if lines:
                    lines = set(lines)
                    texts[i] = "\n".join(t for n, t in enumerate(texts[i].split("\n")) if n not in lines)
            columns = batch.columns[:place]
            columns[text_place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=names)

    # Like the documents, this side grows with the table.
    gone = gone.hint("merge")
    return docs.join(gone, docs[id_col] == gone["removed_from"], "left").mapInArrow(cut, docs.schema)
