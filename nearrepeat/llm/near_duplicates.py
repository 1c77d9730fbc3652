"""Near-duplicate documents by b-bit MinHash.

Documents are compared by their sets of five-word shingles. Documents with the
same set form a class and one of them stands for it. Bands of MinHash values
bring candidates together; within a band's bucket the low bits of the minima,
packed into 64 bytes, estimate the similarity, and pairs well below the limit
are let go. What remains hangs together in small families. Their whole texts are
compared exactly, so every reported link holds on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearrepeat.llm import groups, minhash
from nearrepeat.llm.textarrays import WORD_BASE, Runs, runs, slices, span_codes
from nearrepeat.operators.components import components, stored
from nearrepeat.session import new_run_dir

SHINGLE_WORDS = 5
HASHES, ROWS_PER_BAND = 128, 4
#: The estimate's standard error is at most 0.045 with 128 minima; four of them are let pass.
MARGIN = 0.18
BLOCK = 20_000


def shingle_sets(words: Runs) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles and bounds; a shorter text has its whole word sequence as one."""
    at, codes = words.windows(SHINGLE_WORDS)
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE_WORDS))
    rows = np.concatenate([words.rows[at], short])
    codes = np.concatenate([codes, span_codes(words.codes, words.first[short], words.first[short + 1], WORD_BASE)])
    return minhash.distinct_sets(rows, codes, len(words.counts))


def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        codes, bounds = shingle_sets(runs(batch.column("text"), lower=True))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes)])
        values = minhash.minima(codes, bounds, HASHES)
        keys = minhash.band_keys(values, ROWS_PER_BAND)
        packed = minhash.low_bits(values)
        yield pa.record_batch({
            "id": batch.column("id"),
            "n_shingles": np.diff(bounds),
            "set_code": (sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64),
            "bits": pa.array([x.tobytes() for x in packed], pa.binary()),
            "bands": pa.ListArray.from_arrays(np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32), keys.ravel()),
        })


def likely_links(least: float):
    """Links between a bucket's members whose estimated similarity is at least ``least``."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bounds in groups.whole_groups(batches, ["key", "lo", "hi"]):
            ids = batch.column("id").to_numpy()
            bits = np.frombuffer(b"".join(batch.column("bits").to_pylist()), np.uint64).reshape(len(ids), -1)
            links = []
            for lo, hi in zip(bounds[:-1], bounds[1:]):
                own = bits[lo:hi]
                links += [(lo + i, lo + j) for i, j in groups.spanning_links(
                    hi - lo, lambda i, rest: minhash.estimated_similarity(own[i], own[rest]) >= least)]
            yield link_batch(ids, links)
    return find


def link_batch(ids: np.ndarray, links: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = ids[np.array(links, np.int64).reshape(-1, 2)]
    return pa.record_batch({"a": pairs[:, 0], "b": pairs[:, 1]})


class SetOverlaps:
    """Which sets of a group are similar enough to one of them, by exact sizes of their intersections.

    Two similar sets differ in few values, so they have one in common even among the rarest few of
    each. Only sets that do are compared: a group of texts made to one pattern, none of them similar
    enough, takes little more than one look at each.
    """

    def __init__(self, codes: np.ndarray, bounds: np.ndarray, percent: int):
        _, inverse, counts = np.unique(codes, return_inverse=True, return_counts=True)
        rarity = np.empty(len(counts), np.int64)
        rarity[np.argsort(counts, kind="stable")] = np.arange(len(counts))
        self.bounds, self.percent, self.sizes = bounds, percent, np.diff(bounds)
        rows = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.codes = rarity[inverse]
        self.codes = self.codes[np.lexsort((self.codes, rows))]  # each set's rarest values first
        self.rare = self.sizes - np.maximum(-(-percent * self.sizes // 100), 1) + 1
        among = np.flatnonzero(np.arange(len(rows)) - bounds[rows] < self.rare[rows])
        among = among[np.argsort(self.codes[among], kind="stable")]
        self.holders, self.held = rows[among], np.searchsorted(self.codes[among], np.arange(len(counts) + 1))
        self.mine, self.met = np.zeros(len(counts), bool), np.zeros(len(self.sizes), bool)

    def comparable(self, i: int, rest: np.ndarray) -> np.ndarray:
        """Which of the others have one of the set's rarest values among their own rarest."""
        met = [self.holders[self.held[c]:self.held[c + 1]] for c in self.codes[self.bounds[i]:self.bounds[i] + self.rare[i]]]
        for holders in met:
            self.met[holders] = True
        near = self.met[rest]
        for holders in met:
            self.met[holders] = False
        return near

    def __call__(self, i: int, rest: np.ndarray) -> np.ndarray:
        near = self.comparable(i, rest)
        others = rest[near]
        if len(others):
            own, sizes = self.codes[self.bounds[i]:self.bounds[i + 1]], self.sizes[others]
            starts = np.cumsum(sizes) - sizes
            self.mine[own] = True
            found = self.mine[self.codes[np.repeat(self.bounds[others] - starts, sizes) + np.arange(sizes.sum())]]
            self.mine[own] = False
            common = np.add.reduceat(found, starts, dtype=np.int64)
            near[near] = 100 * common >= self.percent * (len(own) + sizes - common)
        return near


def exact_links(percent: int, sets_of, keys: list[str]):
    """Links between a group's texts whose sets have a similarity of at least ``percent`` hundredths."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, groups_at in groups.whole_groups(batches, keys, rows=200):
            codes, bounds = sets_of(batch.column("text"))
            links = []
            for lo, hi in zip(groups_at[:-1], groups_at[1:]):
                if hi - lo > 1:
                    own = SetOverlaps(codes[bounds[lo]:bounds[hi]], bounds[lo:hi + 1] - bounds[lo], percent)
                    links += [(lo + i, lo + j) for i, j in groups.spanning_links(hi - lo, own)]
            yield link_batch(batch.column("id").to_numpy(), links)
    return find


def near_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    similarity: float = 0.75) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``similarity``.

    Returns ``id_col``, ``n_shingles``, ``component_id`` (the smallest id that
    links reach) and ``kept`` (true for that document). Only the two named
    columns are read; ids are integers. A null or wordless text has an empty set
    and no links; a null id has none either and is kept. Rows that repeat an id
    count as one document.
    """
    run = new_run_dir(spark, "near-duplicates")
    percent = round(100 * similarity)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = stored(spark, texts.mapInArrow(
        sign, "id long, n_shingles long, set_code long, bits binary, bands array<long>"), f"{run}/signatures")
    linkable = signed.where("id is not null and n_shingles > 0")
    classes = linkable.groupBy("n_shingles", "set_code").agg(F.min("id").alias("first_id"))
    first = linkable.join(classes.select(F.col("first_id").alias("id")), "id", "left_semi")
    buckets = groups.shared_keys(first.select(F.explode("bands").alias("key"), "id"))
    buckets = buckets.join(first.select("id", "bits").dropDuplicates(["id"]), "id").select("key", "id", "bits")
    likely = groups.in_blocks(buckets, "key", "id", BLOCK).mapInArrow(likely_links(similarity - MARGIN), "a long, b long")
    families = components(spark, likely, f"{run}/families")
    # The families grow with the table, so they are never sent whole to every task.
    members = texts.join(families.select(F.col("node").alias("id"), F.col("component").alias("family")).hint("merge"), "id")
    sets_of = lambda column: shingle_sets(runs(column, lower=True))
    sure = groups.in_blocks(members.select("family", "id", "text"), "family", "id", BLOCK).mapInArrow(
        exact_links(percent, sets_of, ["family", "lo", "hi"]), "a long, b long")
    found = components(spark, sure, f"{run}/components")
    classes = classes.join(found.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "n_shingles", "set_code", F.coalesce("component", "first_id").alias("component_id"))
    component = F.when((F.col("n_shingles") > 0) & F.col("id").isNotNull(), F.col("component_id")).otherwise(F.col("id"))
    return signed.select("id", "n_shingles", "set_code").join(classes, ["n_shingles", "set_code"], "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
