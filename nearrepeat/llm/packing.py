"""Packing of tokenised documents into sequences by first-fit decreasing.

Documents are dealt at random into groups of a few megabytes. Within a group,
pieces of at most a sequence are placed from the longest to the shortest, each in
the first sequence with room for it, which a tournament tree over the sequences'
free room finds in logarithmic time.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
GROUP_BYTES = 4 << 20
#: How byte-level BPE splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A long run of white space is one part, but for a last character before a word. The regular
#: expression engine gives up on millions of them, so they are then cut out.
LONG_SPACE = re.compile(r"((?<!\s)\s{50000,}(?:(?=\s\S)|\Z))")

_encoders: dict[int, tiktoken.Encoding] = {}


def ranks(tokenizer_file: str | None) -> bytes:
    """The ranks of a byte-level BPE vocabulary and, after a blank line, its added tokens, to be sent to the tasks (about a megabyte)."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f, open(os.path.splitext(path)[0] + ".json", encoding="utf-8") as described:
        added = {t["content"]: t["id"] for t in json.load(described)["added_tokens"]}
        return f.read().rstrip() + b"\n\n" + json.dumps(added).encode()


def encoded(texts: list[str], model: bytes) -> list[bytes]:
    """Each text's token ids as little-endian 32-bit numbers."""
    key = zlib.crc32(model)
    if key not in _encoders:
        lines, _, added = model.partition(b"\n\n")
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}
        _encoders[key] = tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=merges, special_tokens=json.loads(added))
    return [token_ids(_encoders[key], t) for t in texts]


def token_ids(encoder: tiktoken.Encoding, text: str) -> bytes:
    try:
        return encoder.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
    except ValueError:
        parts = LONG_SPACE.split(text)
        if len(parts) == 1:
            raise
        return b"".join(np.array(encoder._encode_single_piece(part), "<u4").tobytes() if n % 2 else token_ids(encoder, part)
                        for n, part in enumerate(parts))


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each piece: longest first, each into the first bin with room."""
    leaves = 1 << max(1, len(sizes) - 1).bit_length()
    room = [capacity] * (2 * leaves)  # a node has the most room below it
    bins = np.zeros(len(sizes), np.int64)
    for i in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[i]), 1
        while node < leaves:
            node = 2 * node if room[2 * node] >= size else 2 * node + 1
        bins[i] = node - leaves
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins


def packed_group(docs: pa.Table, model: bytes, capacity: int) -> pa.Table:
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
    ids = [x + end for x in encoded([t or "" for t in docs.column("text").to_pylist()], model)]
    totals = np.array([len(x) // 4 for x in ids])
    pieces = -(-totals // capacity)
    doc = np.repeat(np.arange(len(ids)), pieces)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
    length = np.minimum(totals[doc] - start, capacity)
    bins = first_fit_decreasing(length, capacity)
    order = np.argsort(bins, kind="stable")
    ends = np.cumsum(length[order])
    used = np.bincount(bins, length).astype(np.int64)
    first = np.cumsum(used) - used
    offset = np.zeros(len(doc), np.int64)
    offset[order] = ends - length[order] - first[bins[order]]
    group = docs.column("part")[0].as_py()
    power_of_two = (used & (used - 1)) == 0
    return pa.table({
        "id": docs.column("id").take(pa.array(doc)), "start": start, "length": length, "doc_tokens": totals[doc],
        "sequence_id": (group << 32) + bins, "offset": offset, "padded_length": np.where(power_of_two, used, capacity)[bins],
        "token_ids": pa.array([ids[d][4 * s:4 * (s + n)] for d, s, n in zip(doc.tolist(), start.tolist(), length.tolist())], pa.binary())})


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer_file: str | None = None,
         capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut and place every document's tokens in sequences of at most ``capacity`` tokens.

    One row per piece: ``id_col``, ``start`` (tokens of the document before it),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence,
    ``padded_length`` (the capacity, or the sequence's own length if that is a
    power of two) and ``token_ids`` (little-endian 32-bit numbers). Each document
    ends with token 1, so a null or empty text has that one. Only the two named
    columns are read. ``tokenizer_file`` has a byte-level BPE vocabulary as ranks; by
    default ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names. The .json
    file of the same name beside it lists the added tokens, such as <|endoftext|>,
    which have their own ids in texts too.
    """
    model = ranks(tokenizer_file)
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn(
        "part", F.pmod(F.xxhash64("id", "text"), F.lit(int(size // GROUP_BYTES) + 1)))
    return texts.groupBy("part").applyInArrow(
        lambda group: packed_group(group, model, capacity),
        f"id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, padded_length long, token_ids binary",
    ).withColumnRenamed("id", id_col)
