"""Removal of exact passages that occur more than once in a corpus, by fixed-block anchors.

Each text is cut into non-overlapping blocks of half a passage, so that every
passage contains a whole block. The blocks are the index and every rolling window
of block length in every text is a probe. Only passages whose block the probes
found elsewhere can repeat; these hits are extended to full passages, which are
compared in turn, and overlapping repeats merge into maximal ones.

Texts are dealt once into chunks. What chunks ask each other travels as sorted
arrays of codes, dealt by code into buckets, and comes back as one bit per code,
so neither the texts of a frequent passage nor pairs of them ever meet.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearrepeat.llm.textarrays import Runs, covered, runs, slices

PASSAGE_WORDS = 35
#: Bytes of text in a chunk. The larger the corpus, the larger the chunks (with the root of its
#: size), so that messages between chunks and buckets stay few: 400 MB at 100 TB.
LEAST_CHUNK_BYTES, CHUNK_GROWTH = 4 << 20, 40
BUCKETS_PER_CHUNK = 0.25
MESSAGE = "bucket long, chunk long, offered binary, twice binary, asked binary"
ANSWER = "chunk long, step long, bucket long, found binary"


def packed(flags: np.ndarray) -> bytes:
    return np.packbits(flags).tobytes()


def unpacked(data: bytes, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(data, np.uint8), count=n).astype(bool)


class Exchange:
    """Finds out which codes occur twice or more in all chunks together."""

    def __init__(self, step: int, buckets: int, width: type):
        self.step, self.buckets, self.width = step, buckets, width

    def bounds(self, codes: np.ndarray) -> np.ndarray:
        """Where each bucket begins among ascending codes; a bucket is a range of their upper halves."""
        at = (codes >> np.uint64(32)) * np.uint64(self.buckets) >> np.uint64(32)
        return np.searchsorted(at, np.arange(self.buckets + 1, dtype=np.uint64))

    def ask(self, chunk: int, offered: np.ndarray, asked: np.ndarray | None = None) -> pa.Table:
        """A message to each bucket: what this chunk has, and what it asks about (null: the same)."""
        offered = np.sort(offered)
        new = np.ones(len(offered), bool)
        new[1:] = offered[1:] != offered[:-1]
        at = np.flatnonzero(new)
        twice = np.diff(np.append(at, len(offered))) > 1
        offered = offered[at]
        parts = self.bounds(offered)
        asks = None if asked is None else self.bounds(asked)
        rows = [(b, chunk, offered[lo:hi].astype(self.width).tobytes(), packed(twice[lo:hi]),
                 None if asked is None else asked[asks[b]:asks[b + 1]].astype(self.width).tobytes())
                for b, (lo, hi) in enumerate(zip(parts[:-1], parts[1:])) if hi > lo]
        names = [f.split()[0] for f in MESSAGE.split(", ")]
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
        return pa.table([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)

    def answer(self, messages: pa.Table) -> pa.Table:
        """For each chunk's codes in one bucket, whether all chunks together have them twice."""
        offered = [np.frombuffer(x, self.width) for x in messages.column("offered").to_pylist()]
        again = [o[unpacked(t, len(o))] for o, t in zip(offered, messages.column("twice").to_pylist())]
        codes = np.sort(np.concatenate(offered + again))
        codes = codes[1:][codes[1:] == codes[:-1]]
        found = []
        for own, asked in zip(offered, messages.column("asked").to_pylist()):
            own = own if asked is None else np.frombuffer(asked, self.width)
            at = np.minimum(np.searchsorted(codes, own), len(codes) - 1)
            found.append(packed(codes[at] == own) if len(codes) else packed(np.zeros(len(own), bool)))
        n = messages.num_rows
        return pa.table({"chunk": messages.column("chunk"), "step": np.full(n, self.step),
                         "bucket": messages.column("bucket"), "found": pa.array(found, pa.binary())})

    def read(self, answers: pa.Table, codes: np.ndarray) -> np.ndarray:
        """Which of a chunk's ascending distinct codes were found."""
        out, parts = np.zeros(len(codes), bool), self.bounds(codes)
        for step, b, found in zip(*(answers.column(c).to_pylist() for c in ("step", "bucket", "found"))):
            if step == self.step:
                out[parts[b]:parts[b + 1]] = unpacked(found, parts[b + 1] - parts[b])
        return out


class Passages:
    """The steps that a chunk of texts goes through."""

    def __init__(self, words: int, buckets: int):
        self.words, self.block = words, (words + 1) // 2
        self.blocks, self.whole = Exchange(1, buckets, np.uint32), Exchange(2, buckets, np.uint64)

    def texts(self, chunk: pa.Table):
        for batch in slices(chunk.combine_chunks().to_batches()):
            yield batch, runs(batch.column("text"))

    def anchors(self, text: Runs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rolling windows of block length: first words, codes, and which are blocks of the index."""
        at, codes = text.windows(self.block)
        return at, codes, (at - text.first[text.rows[at]]) % self.block == 0

    def probe(self, chunk: pa.Table) -> pa.Table:
        rolling, blocks = [], []
        for _, text in self.texts(chunk):
            _, codes, fixed = self.anchors(text)
            rolling.append(codes)
            blocks.append(codes[fixed])
        return self.blocks.ask(chunk.column("chunk")[0].as_py(), np.concatenate(rolling), np.unique(np.concatenate(blocks)))

    def extended(self, chunk: pa.Table, answers: pa.Table):
        """Per batch, the passages whose block was found elsewhere: first words and codes."""
        texts = list(self.texts(chunk))
        anchors = [self.anchors(text) for _, text in texts]
        blocks = np.unique(np.concatenate([codes[fixed] for _, codes, fixed in anchors]))
        blocks = blocks[self.blocks.read(answers, blocks)]
        for (batch, text), (at, codes, fixed) in zip(texts, anchors):
            hit = np.zeros(len(text.codes) + self.block, bool)
            hit[at[fixed][np.isin(codes[fixed], blocks)]] = True
            at, codes = text.windows(self.words)
            first = text.first[text.rows[at]]
            block = first + -(-(at - first) // self.block) * self.block
            yield batch, text, at[hit[block]], codes[hit[block]]

    def compare(self, chunk: pa.Table, answers: pa.Table) -> pa.Table:
        if not chunk.num_rows:
            return self.whole.ask(0, np.zeros(0, np.uint64))
        codes = [codes for _, _, _, codes in self.extended(chunk, answers)]
        return self.whole.ask(chunk.column("chunk")[0].as_py(), np.concatenate(codes))

    def remove(self, chunk: pa.Table, answers: pa.Table) -> pa.Table:
        parts = list(self.extended(chunk, answers)) if chunk.num_rows else []
        found = np.unique(np.concatenate([codes for *_, codes in parts])) if parts else np.zeros(0, np.uint64)
        found = found[self.whole.read(answers, found)]
        out = []
        for batch, text, at, codes in parts:
            gone = covered(at[np.isin(codes, found)], self.words, len(text.codes))
            left = np.bincount(text.rows[~gone], minlength=batch.num_rows)
            out.append(pa.table({"id": batch.column("id"), "n_words": text.counts, "n_removed": text.counts - left,
                                 "kept_text": joined(text, ~gone)}))
        return pa.concat_tables(out) if out else pa.table({
            "id": chunk.column("id"), "n_words": pa.array([], pa.int64()), "n_removed": pa.array([], pa.int64()), "kept_text": pa.array([], pa.string())})


def joined(text: Runs, kept: np.ndarray) -> pa.Array:
    """Each text's kept words with one space between them."""
    rows, starts, sizes = text.rows[kept], text.starts[kept], text.ends[kept] - text.starts[kept]
    spaced = np.zeros(len(rows), np.int64)
    spaced[:-1] = rows[1:] == rows[:-1]
    ends = np.cumsum(sizes + spaced)
    at = np.repeat(starts - (ends - sizes - spaced), sizes + spaced) + np.arange(ends[-1] if len(ends) else 0)
    data = text.data[np.minimum(at, len(text.data) - 1)]
    data[ends[spaced > 0] - 1] = 0x20
    bounds = np.concatenate([[0], ends])[np.searchsorted(rows, np.arange(len(text.first)))]
    return pa.Array.from_buffers(pa.string(), len(text.first) - 1,
                                 [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = PASSAGE_WORDS) -> DataFrame:
    """Remove every word that lies in a passage of ``words`` words that also starts anywhere else.

    Returns ``id_col``, ``n_words``, ``n_removed`` and ``kept_text`` (the other
    words, one space between them), one row per row. All copies of a passage go,
    the first one too, whether in one text or several. Only the two named columns
    are read; a null text has no words.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    parts = int(size / max(LEAST_CHUNK_BYTES, CHUNK_GROWTH * size ** 0.5)) + 1
    buckets = int(parts * BUCKETS_PER_CHUNK) + 1
    steps = Passages(words, buckets)
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn(
        "chunk", F.pmod(F.xxhash64("id", "text"), F.lit(parts)))
    chunks = texts.groupBy("chunk")
    # Spark reads a function's arity to decide what to pass, which bound methods would mislead.
    near = chunks.applyInArrow(lambda chunk: steps.probe(chunk), MESSAGE).groupBy("bucket").applyInArrow(
        lambda messages: steps.blocks.answer(messages), ANSWER)
    whole = chunks.cogroup(near.groupBy("chunk")).applyInArrow(
        lambda chunk, answers: steps.compare(chunk, answers), MESSAGE).groupBy("bucket").applyInArrow(
        lambda messages: steps.whole.answer(messages), ANSWER)
    return chunks.cogroup(near.union(whole).groupBy("chunk")).applyInArrow(
        lambda chunk, answers: steps.remove(chunk, answers),
        f"id {kind}, n_words long, n_removed long, kept_text string").withColumnRenamed("id", id_col)
