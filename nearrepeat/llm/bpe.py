"""Byte-pair encoding of whole texts with a vocabulary of word pieces, and decoding.

Vocabularies of this sort mark the end of a word and drop white space. A word is merged
in a contiguous array: its parts, and beside them the rank of each two neighbours. The
lowest rank is looked for, the boundary there goes, and the ranks on both sides are
computed anew. The new words of some texts lie below each other in one array, so that
each step serves all of them; words that come again are looked up. Scanning is
quadratic, so words of over ``SHORT_WORD`` bytes keep their ranks in a heap, with the
same result.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nearrepeat.llm.textarrays import slices

SHORT_WORD = 64
#: How many words a worker remembers from one slice of texts to the next.
REMEMBERED = 1 << 18
NO_MERGE = 1 << 62
#: Runs of characters that Unicode does not count as white space.
STRETCH = re.compile("[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
#: Visible ASCII characters and white space; only bytes like these stand for themselves in words.
PLAIN = re.compile(r"[\t-\r -~]*")
#: The words of a plain text in lower case. Other texts are split by the vocabulary's own rules,
#: which know the letters of its Unicode version.
ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\t-\r a-z0-9]+")

_encoders: dict[int, "Encoder"] = {}


def vocabulary(tokenizer_file: str | None) -> bytes:
    """A tokenizer's description, to be sent to the tasks (about two megabytes)."""
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as f:
        return f.read()


def encoder(description: bytes) -> "Encoder":
    """The encoder of a description; a worker builds it once."""
    key = zlib.crc32(description)
    if key not in _encoders:
        _encoders[key] = Encoder(description)
    return _encoders[key]


def byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if it is visible, else one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in visible else chr(next(hidden)) for b in range(256)]


class Encoder:
    """Encodes texts with one vocabulary; remembers the ids of words."""

    def __init__(self, description: bytes):
        told = json.loads(description)
        model = told["model"]
        ids = model["vocab"]
        letters, end = byte_letters(), model["end_of_word_suffix"] or ""
        self.inner = np.array([ids[c] for c in letters])  # of each byte of a word but the last
        self.last = np.array([ids[c + end] for c in letters])
        self.byte_of = {c: b for b, c in enumerate(letters)}
        self.base = max(ids.values()) + 1
        pairs = np.array([ids[a] * self.base + ids[b] for a, b in model["merges"]])
        self.joined = np.array([ids[a + b] for a, b in model["merges"]])  # the id of a pair, by its rank
        self.rank_order = np.argsort(pairs)
        self.pairs = pairs[self.rank_order]
        self.added = {t["content"]: t["id"] for t in told["added_tokens"]}
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")")
        rules = Tokenizer.from_str(description.decode())  # for normalising and splitting only
        self.normalize, self.split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        names = {i: t for t, i in {**ids, **self.added}.items()}
        self.tokens = pa.array([names.get(i) for i in range(max(names) + 1)])
        self.forget()

    def forget(self) -> None:
        self.ids_of = {t: np.array([i], "<u4").tobytes() for t, i in self.added.items()}
        self.words_of: dict[str, list[str]] = {}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of ids; NO_MERGE where the two are never joined."""
        wanted = left * self.base + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.rank_order[at], NO_MERGE)

    def merge_short(self, parts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Join neighbours in each row until no pair has a rank: the lowest first, the leftmost of equal ones.

        ``sizes`` tells how many parts of each row count. Returns both as they are in the end.
        """
        out, left = parts.copy(), sizes.copy()
        rows, columns = np.arange(len(parts)), np.arange(parts.shape[1])
        ranks = np.full(parts.shape, NO_MERGE)  # of each part with the next one
        ranks[:, :-1] = np.where(columns[1:] < sizes[:, None], self.ranks(parts[:, :-1], parts[:, 1:]), NO_MERGE)
        while len(rows):
            at = ranks.argmin(1)
            lowest = ranks[np.arange(len(rows)), at]
            done = lowest == NO_MERGE
            if done.any():
                out[rows[done], :parts.shape[1]] = parts[done]
                rows, parts, ranks, at, lowest = (x[~done] for x in (rows, parts, ranks, at, lowest))
            left[rows] -= 1
            width = int(left[rows].max(initial=0))
            kept = columns[:width] + (columns[:width] > at[:, None])  # without the part after the boundary
            parts = np.take_along_axis(parts, kept, 1)
            ranks = np.take_along_axis(ranks, columns[:width] + (columns[:width] >= at[:, None]), 1)
            here = np.arange(len(rows))
            parts[here, at] = self.joined[lowest]
            before = np.flatnonzero(at > 0)
            ranks[before, at[before] - 1] = self.ranks(parts[before, at[before] - 1], parts[before, at[before]])
            after = at + 1 < left[rows]
            ranks[here[~after], at[~after]] = NO_MERGE
            after = np.flatnonzero(after)
            ranks[after, at[after]] = self.ranks(parts[after, at[after]], parts[after, at[after] + 1])
        return out, left

    def merge_long(self, parts: list[int]) -> list[int]:
        """The same for one word of any length, in a time that hardly grows faster than it does."""
        end = len(parts)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        rank_of = self.rank_table
        waiting = [(rank_of[p], i) for i, p in enumerate(zip(parts, parts[1:])) if p in rank_of]
        heapq.heapify(waiting)
        while waiting:
            rank, i = heapq.heappop(waiting)
            j = after[i]
            if parts[i] < 0 or j == end or rank_of.get((parts[i], parts[j])) != rank:
                continue  # one of the two has been joined with another part since
            parts[i], parts[j] = int(self.joined[rank]), -1
            after[i] = j = after[j]
            if j < end:
                before[j] = i
            for a, b in ((before[i], i), (i, j)):
                if a >= 0 and b < end and (parts[a], parts[b]) in rank_of:
                    heapq.heappush(waiting, (rank_of[parts[a], parts[b]], a))
        return [p for p in parts if p >= 0]

    @property
    def rank_table(self) -> dict[tuple[int, int], int]:
        if not hasattr(self, "_rank_table"):
            self._rank_table = {divmod(p, self.base): r for p, r in zip(self.pairs.tolist(), self.rank_order.tolist())}
        return self._rank_table

    def learn(self, words: Iterable[str]) -> None:
        """Merge the words, given as the letters of their bytes, and remember their ids."""
        raw = [(w, w.encode() if w.isascii() else bytes(map(self.byte_of.__getitem__, w))) for w in words]
        raw.sort(key=lambda r: len(r[1]))
        sizes = np.array([len(b) for _, b in raw])
        data = np.frombuffer(b"".join(b for _, b in raw), np.uint8)
        ends = np.cumsum(sizes)
        ids = self.inner[data]
        ids[ends - 1] = self.last[data[ends - 1]]
        for lo, hi in ((0, 4), (4, 8), (8, 12), (12, 20), (20, SHORT_WORD)):
            first, stop = np.searchsorted(sizes, [lo, hi], side="right")
            if first == stop:
                continue
            n, width = sizes[first:stop], int(sizes[stop - 1])
            parts = np.zeros((stop - first, width), np.int64)
            parts[np.arange(width) < n[:, None]] = ids[ends[first] - sizes[first]:ends[stop - 1]]
            parts, left = self.merge_short(parts, n)
            flat = parts[np.arange(width) < left[:, None]].astype("<u4").tobytes()
            bounds = (4 * np.cumsum(left)).tolist()
            for (word, _), a, b in zip(raw[first:stop], [0, *bounds], bounds):
                self.ids_of[word] = flat[a:b]
        for i in range(int(np.searchsorted(sizes, SHORT_WORD, side="right")), len(raw)):
            self.ids_of[raw[i][0]] = np.array(self.merge_long(ids[ends[i] - sizes[i]:ends[i]].tolist()), "<u4").tobytes()

    def stretch(self, text: str) -> list[str]:
        """The words of a text without white space, each as the letters of its bytes."""
        words: list[str] = []
        for piece in self.added_pattern.split(text) if self.added else [text]:
            words += [piece] if piece in self.added else [w for w, _ in self.split(self.normalize(piece))]
        self.words_of[text] = words
        return words

    def words(self, text: str) -> list[str]:
        """The words of a text, each as the letters of its bytes."""
        if PLAIN.fullmatch(text) and not any(map(text.__contains__, self.added)):
            return ASCII_WORDS.findall(text.lower())
        known = self.words_of.get
        return [w for s in STRETCH.findall(text) for w in known(s) or self.stretch(s)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's token ids as little-endian 32-bit numbers."""
        if max(len(self.ids_of), len(self.words_of)) > REMEMBERED:
            self.forget()
        words = list(map(self.words, texts))
        new = set().union(*words).difference(self.ids_of)
        if new:
            self.learn(new)
        return [b"".join(map(self.ids_of.__getitem__, w)) for w in words]


def encode(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer_file: str | None = None) -> DataFrame:
    """The token ids of every whole text: ``id_col`` and ``token_ids``, one row per document.

    Null and empty texts, and those of white space only, have no tokens. Added tokens
    such as <|endoftext|> have their own ids in texts too; nothing is put before or
    after a text. Rows come back as often as they stand in ``docs``; only the two named
    columns are read. ``tokenizer_file`` describes a BPE vocabulary that drops white
    space, by default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    description = vocabulary(tokenizer_file)

    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoder(description)
        for batch in slices(batches):
            rows = encoding.encode([t or "" for t in batch.column("text").to_pylist()])
            bounds = np.cumsum([0, *(len(r) // 4 for r in rows)]).astype(np.int32)
            numbers = pa.array(np.frombuffer(b"".join(rows), "<i4"))
            yield pa.record_batch({"id": batch.column("id"), "token_ids": pa.ListArray.from_arrays(bounds, numbers)})

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(ids, f"id {kind}, token_ids array<int>").withColumnRenamed("id", id_col)


def decode(rows: DataFrame, ids_col: str = "token_ids", text_col: str = "decoded", tokenizer_file: str | None = None) -> DataFrame:
    """The rows with ``text_col``: the tokens of ``ids_col`` as text, joined by a space each.

    Word ends stay visible, since the vocabulary has no rule that takes them out. Ids
    that it does not have are left out; a null list gives an empty text.
    """
    description = vocabulary(tokenizer_file)

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(description).tokens
        for batch in batches:
            lists = batch.column(ids_col)
            numbers = lists.flatten()
            bounds = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())]).astype(np.int32)
            yield batch.append_column(text_col, pc.binary_join(pa.ListArray.from_arrays(bounds, tokens.take(numbers)), " "))

    return rows.mapInArrow(texts, rows.withColumn(text_col, F.lit("")).schema)
