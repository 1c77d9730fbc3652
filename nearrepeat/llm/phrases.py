"""Phrases whose words stand together more often than apart, per language.

Frequent phrases are found shard by shard. A phrase with the wanted support in the
whole corpus must reach, in at least one shard, the share of the support that the shard
has of the text. So each shard is mined completely at that lower support, what is
frequent somewhere becomes a candidate, and all candidates are then counted exactly over
the whole corpus. In a corpus of more shards than the support, the local support is one;
what keeps the work small then is that a phrase is only looked at if the words, and
later the pairs of words, within it are frequent.

Candidates go to the tasks as a table of bits with a fixed size. Where two phrases share
a bit, one of them may be counted for nothing; it never changes a result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nearrepeat.llm.bittable import in_table, joined, words_of
from nearrepeat.llm.textarrays import BYTE_BASE, WORD_BASE, mixed, runs, slices, span_codes
from nearrepeat.operators.components import stored
from nearrepeat.session import new_run_dir

SHARD_BYTES = 4 << 20
#: Text for each of the parts that the shards' finds are dealt to, by code.
PART_BYTES = 32 << 20
PIECE_ENDS = b".,;:!?\n\v\f\r"
NO_LANGUAGE = "und"


class Phrases:
    """The words of some texts, and the phrases within their pieces."""

    def __init__(self, batch: pa.RecordBatch, parts: int):
        self.text = runs(batch.column("text"), b" \t" + PIECE_ENDS, lower=True)
        self.parts = parts
        ends = np.zeros(256, np.int32)
        ends[list(PIECE_ENDS)] = 1
        piece = np.cumsum(ends[self.text.data])[self.text.starts] if len(self.text.starts) else np.zeros(0, np.int32)
        #: equal for neighbouring words only if they are in one piece of one text
        self.piece = piece + self.text.rows
        self.langs = batch.column("lang").to_pylist()
        salt = {x: int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in set(self.langs)}
        self.salts = np.array([salt[x] for x in self.langs], np.uint64)[self.text.rows]

    def starts(self, n: int) -> np.ndarray:
        """The first words of all phrases of n words."""
        last = len(self.piece) - n + 1
        return np.flatnonzero(self.piece[:max(last, 0)] == self.piece[n - 1:]) if last > 0 else np.zeros(0, np.int64)

    def codes(self, at: np.ndarray, n: int) -> np.ndarray:
        """A 64-bit code of each phrase of n words and its language."""
        words = self.text.codes[at] if n == 1 else span_codes(self.text.codes, at, at + n, WORD_BASE)
        return mixed(words + self.salts[at] * np.uint64(BYTE_BASE))

    def keys(self, at: np.ndarray, n: int) -> np.ndarray:
        """Shorter codes for the search of candidates: the part they are dealt to, and 32 bits."""
        c = self.codes(at, n)
        return (c >> np.uint64(32)) % np.uint64(self.parts) << np.uint64(32) | c & np.uint64(0xFFFFFFFF)

    def candidates(self, n: int, table: np.ndarray | None, inner: int) -> np.ndarray:
        """The first words of the phrases of n words in which every phrase of ``inner`` words is in the table."""
        at = self.starts(n)
        if table is None or not len(at):
            return at
        known = np.zeros(len(self.piece), bool)
        shorter = self.starts(inner)
        known[shorter] = in_table(table, self.keys(shorter, inner))
        for k in range(n - inner + 1):
            at = at[known[at + k]]
        return at

    def spelled(self, at: np.ndarray, n: int) -> pa.Array:
        """The phrases as text, their words joined by a space each."""
        t = self.text
        spaced = t.ends - t.starts + 1
        after = np.cumsum(spaced)
        words = np.append(t.data, np.uint8(32))[np.repeat(t.starts - after + spaced, spaced) + np.arange(spaced.sum())]
        words[after - 1] = 32
        first = (after - spaced)[at]
        sizes = after[at + n - 1] - 1 - first
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        taken = words[np.repeat(first - bounds[:-1], sizes) + np.arange(bounds[-1])]
        return pa.StringArray.from_buffers(len(at), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(taken))


def mined_shards(sizes: list[int], inner: int, table: Callable[[], np.ndarray | None], support: int, total: int, parts: int):
    """A task's part in mining: each shard's locally frequent phrases as packed keys and counts, per part.

    A shard keeps back up to ``unseen`` finds of the phrases that it doesn't report, so it
    tells that number, and counts only what it found beyond it.
    """

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=SHARD_BYTES):
            shard = Phrases(batch, parts)
            keys = np.concatenate([shard.keys(shard.candidates(n, table(), inner), n) for n in sizes])
            keys, counts = np.unique(keys, return_counts=True)
            unseen = max(-(-support * len(shard.text.data) // total) - 1, 0)
            keys, counts = keys[counts > unseen], (counts[counts > unseen] - unseen).astype("<u4")
            bounds = np.searchsorted(keys >> np.uint64(32), np.arange(parts + 1, dtype=np.uint64))
            told = np.arange(parts) if unseen else np.flatnonzero(np.diff(bounds))
            low = keys.astype("<u4")
            pack = lambda v: pa.array([v[bounds[i]:bounds[i + 1]].tobytes() for i in told], pa.binary())
            yield pa.record_batch({"part": told, "unseen": np.full(len(told), unseen), "keys": pack(low), "counts": pack(counts)})

    return mine


def frequent_bits(support: int):
    """The bits of a part's keys that can have the support, with all that the shards may have kept back."""

    def add(group: pa.Table) -> pa.Table:
        packed = lambda c: np.frombuffer(b"".join(group.column(c).to_pylist()), "<u4")
        keys, counts = packed("keys"), packed("counts")
        least = support - pc.sum(group.column("unseen")).as_py()
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.diff(keys.astype(np.int64), prepend=-1))
        sums = np.add.reduceat(counts[order].astype(np.int64), first) if len(first) else first
        found = keys[first[sums >= least]].astype(np.uint64) | np.uint64(group.column("part")[0].as_py() << 32)
        return pa.Table.from_batches([words_of(found)])

    return add


def counted_phrases(spark: SparkSession, docs: DataFrame, text_col: str, lang_col: str, support: int, longest: int) -> DataFrame:
    """(lang, size, phrase, f): every phrase of 1 to ``longest`` words found at least ``support`` times, exactly counted.

    The row of size 0 and an empty phrase has the number of all words of its language.
    """
    texts = docs.select(F.col(text_col).alias("text"), F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANGUAGE)).alias("lang")).where("text <> ''")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    parts = total // PART_BYTES + 8
    context = spark.sparkContext
    all_bits, table = np.uint64(0), lambda: None
    for sizes, inner in (([1], 1), ([2], 1), (list(range(3, longest + 1)), 2)):
        if not sizes or sizes[0] > longest:
            break
        mine = mined_shards(sizes, inner, table, support, total, parts)
        found = (texts.mapInArrow(mine, "part long, unseen long, keys binary, counts binary")
                 .groupBy("part").applyInArrow(frequent_bits(support), "word long, bits long"))
        bits = joined(found)
        all_bits = all_bits | bits
        sent = context.broadcast(bits)
        table = lambda sent=sent: sent.value
    wanted = context.broadcast(all_bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=SHARD_BYTES):
            shard = Phrases(batch, parts)
            langs = pa.array(shard.langs, pa.string())
            yield pa.record_batch({"lang": langs, "size": np.zeros(len(langs), np.int32), "phrase": pa.array([""] * len(langs)), "f": shard.text.counts})
            for n in range(1, longest + 1):
                at = shard.candidates(n, wanted.value, n)
                _, first, counts = np.unique(shard.codes(at, n), return_index=True, return_counts=True)
                at = at[first]
                yield pa.record_batch({"lang": langs.take(pa.array(shard.text.rows[at])), "size": np.full(len(at), n, np.int32),
                                       "phrase": shard.spelled(at, n), "f": counts})

    return (texts.mapInArrow(count, "lang string, size int, phrase string, f long")
            .groupBy("lang", "size", "phrase").agg(F.sum("f").alias("f")).where(f"f >= {int(support)} or size = 0"))


def collocations(spark: SparkSession, docs: DataFrame, text_col: str = "text", lang_col: str = "lang", support: int = 30,
                 longest: int = 4, contained_percent: int = 80, top: int = 2000) -> DataFrame:
    """The strongest phrases of each language.

    Letters A-Z count as lower case. Texts are cut into pieces at line ends and at
    ``.,;:!?``, and these into words at spaces and tabs. A candidate has 2 to ``longest``
    words and occurs ``support`` times or more. Cut after any of its words, it scores two
    million times its count over the sum of both parts' counts, rounded down; its lowest
    score counts, of equal ones that of the first cut. Candidates within a longer one that
    has at least ``contained_percent`` of their count are left out.

    Returns ``lang``, ``rank``, ``phrase``, ``a`` (its count), ``l`` and ``r`` (its parts'
    counts), ``n`` (all words of the language) and ``score``: the first ``top`` per language
    by falling score, falling count and rising phrase. A null language is ``und``; null and
    empty texts have no words; repeated rows count each time. Only the two named columns are read.
    """
    counted = stored(spark, counted_phrases(spark, docs, text_col, lang_col, support, longest), new_run_dir(spark, "phrases"))
    found = counted.where("size > 1").select("lang", "size", F.col("phrase"), F.col("f").alias("a"))
    words = F.split("phrase", " ")
    text = lambda first, n: F.array_join(F.slice(words, first, n), " ")

    cuts = found.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "k", text(F.lit(1), F.col("k")).alias("first"), text(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    part = lambda name, f: counted.where("size > 0").select("lang", F.col("phrase").alias(name), F.col("f").alias(f))
    score = F.expr("cast(2000000 * cast(a as decimal(20, 0)) as decimal(38, 0)) div (cast(l as decimal(20, 0)) + r)")
    scored = (cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))

    inner = found.where("size > 2").withColumn("n", F.explode(F.sequence(F.lit(2), F.col("size") - 1))).withColumn(
        "at", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("n") + 1)))
    around = inner.select("lang", text(F.col("at"), F.col("n")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    within = F.expr(f"100 * cast(longer as decimal(20, 0)) >= {int(contained_percent)} * cast(a as decimal(20, 0))")
    left = scored.join(around, ["lang", "phrase"], "left").where(~F.coalesce(within, F.lit(False))).select("lang", "phrase", "a", "cut.*")

    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # A language may hold most phrases: the best of each share of them first, then the best of all.
    left = left.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    for keys in (["lang", "share"], ["lang"]):
        left = left.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    n = counted.where("size = 0").select("lang", F.col("f").alias("n"))
    return left.join(n, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
