"""Quality rules by distribution divergence.

A document's characters (by class) and its words (common words of its language)
are counted and both shares are compared with those of its language by
Jensen-Shannon distance. The language references are sums over all documents of
a table. Short texts give no reliable shares, so each comparison has a least
length, and it is left out where a language has too few documents or no list of
common words. Two plain rules come first: too few words, or too many repeated ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearrepeat.llm.textarrays import LINE_FEED, covered, per_row, repeated, runs, slices, utf8

#: The most common words of each language, in alphabetical order.
COMMON_WORDS = {
    "de": "auf das dem den der des die ein eine für ist mit nicht sich sie und von zu".split(),
    "en": "a and are as be by for from in is it of on or that the this to was with".split(),
    "es": "con de del el en es la las los no para por que se su un una y".split(),
    "fr": "au dans de des du elle en est et il la le les par pas pour que qui sur un une".split(),
}
WORDS = sorted({w for words in COMMON_WORDS.values() for w in words})
CLASSES = ("lower case", "upper case", "digits", "white space", "punctuation", "symbols", "other scripts")
SYMBOLS = b"#*$%&|<>"
NOT_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())

LEAST_CHARACTERS, LEAST_WORDS = 200, 50
#: By default, a language with fewer documents has no reliable reference.
LEAST_DOCUMENTS = 30
#: Largest distances that ordinary documents of a language have from its reference. A text
#: without any common word has a word distance of 0.38 or more.
MOST_CHARACTER_DISTANCE, MOST_WORD_DISTANCE = 0.25, 0.31

FIELDS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
          "character_distance double, word_distance double, kept boolean")


def _class_of_bytes() -> np.ndarray:
    """The class of each byte; a character counts by its first byte, and further bytes have none (7)."""
    out = np.full(256, CLASSES.index("punctuation"), np.int64)
    for b in range(128):
        c = chr(b)
        if c.islower() or c.isupper():
            out[b] = CLASSES.index("lower case" if c.islower() else "upper case")
        elif c.isdigit():
            out[b] = CLASSES.index("digits")
        elif c.isspace():
            out[b] = CLASSES.index("white space")
    out[list(SYMBOLS)] = CLASSES.index("symbols")
    out[0x80:0xC0] = len(CLASSES)
    out[0xC0:0xD0] = CLASSES.index("lower case")  # letters with accents, Greek and Cyrillic
    out[0xD0:] = CLASSES.index("other scripts")
    return out


CLASS_OF_BYTE = _class_of_bytes()
_word_codes = runs(pa.array(WORDS)).codes
_word_order = np.argsort(_word_codes)


def histograms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per text, its characters in each class, and how often it has each common word or another (last)."""
    words = runs(texts, NOT_LETTERS, lower=True)
    n, k = len(words.counts), len(CLASSES) + 1
    data, bounds = utf8(texts)
    rows = np.repeat(np.arange(n), np.diff(bounds))
    chars = np.bincount(rows * k + CLASS_OF_BYTE[data], minlength=n * k).reshape(n, k)
    found = np.minimum(np.searchsorted(_word_codes[_word_order], words.codes), len(WORDS) - 1)
    which = np.where(_word_codes[_word_order][found] == words.codes, _word_order[found], len(WORDS))
    k = len(WORDS) + 1
    return chars[:, :-1], np.bincount(words.rows * k + which, minlength=n * k).reshape(n, k)


def base_rules(texts: pa.Array) -> dict[str, np.ndarray]:
    """Word, symbol and repetition counts of each text."""
    words = runs(texts)
    data, bounds, rows = words.data, words.bounds, words.rows
    first_byte = (data & 0xC0) != 0x80
    space, symbol = np.zeros(256, bool), np.zeros(256, bool)
    space[[0x20, *range(0x09, 0x0E)]] = True
    symbol[list(SYMBOLS)] = True
    lines = runs(texts, LINE_FEED)
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    later = repeated(lines.rows[has_word], lines.codes[has_word])[1]
    at, codes = words.windows(5)
    at = at[repeated(rows[at], codes)[0]]
    return {
        "n_words": words.counts,
        "word_chars": per_row(first_byte & ~space[data], bounds),
        "n_symbols": per_row(symbol[data], bounds),
        "n_dup_lines": np.bincount(lines.rows[has_word][later], minlength=len(words.counts)),
        "n_repeat_words": per_row(covered(at, 5, len(rows)), words.first),
    }


def distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row of counts from its reference shares."""
    p = counts / np.maximum(counts.sum(1, keepdims=True), 1)
    m = (p + reference) / 2
    part = lambda x: np.where(x > 0, x * np.log2(np.where(x > 0, x, 1) / np.where(m > 0, m, 1)), 0).sum(1)
    return np.sqrt(np.clip((part(p) + part(reference)) / 2, 0, 1))


def language_references(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                        least_documents: int = LEAST_DOCUMENTS) -> dict[str, list[np.ndarray]]:
    """Mean character and word shares of each language that has enough documents with text.

    Every document counts alike. The result has a row per language, however large the table is.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            shares = np.hstack([c / np.maximum(c.sum(1, keepdims=True), 1) for c in histograms(batch.column("text"))])
            langs = np.array(batch.column("lang").to_pylist(), object)
            shares = np.column_stack([shares, shares.any(1)])
            for lang in set(langs) - {None}:
                sums[lang] = sums.get(lang, 0) + shares[langs == lang].sum(0)
        yield pa.record_batch({"lang": pa.array(list(sums), pa.string()),
                               "sums": pa.array([s.tolist() for s in sums.values()], pa.list_(pa.float64()))})

    parts = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).mapInArrow(add, "lang string, sums array<double>")
    size = len(CLASSES) + len(WORDS) + 1
    total = parts.groupBy("lang").agg(*[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(size + 1)])
    total = total.where(F.col(f"s{size}") >= least_documents).drop(f"s{size}")
    out = {}
    for row in total.collect():
        sums = np.array(row[1:], float)
        out[row["lang"]] = [c / max(c.sum(), 1e-12) for c in (sums[:len(CLASSES)], sums[len(CLASSES):])]
    return out


def judged(texts: pa.Array, langs: list[str | None], references: dict[str, list[np.ndarray]]) -> dict[str, np.ndarray]:
    """The base counts, distances and verdict of each text; a distance without a reference is not a number.

    ``spared`` adds long texts of scripts that need no spaces, which fail only for having few words.
    """
    out = base_rules(texts)
    failed = (out["n_words"] < 10) | (100 * out["n_repeat_words"] > 20 * out["n_words"])
    found = histograms(texts)
    characters = found[0].sum(1)
    unspaced = (out["n_words"] < 10) & (characters >= LEAST_CHARACTERS) & (2 * found[0][:, CLASSES.index("other scripts")] > characters)
    kept = ~failed | unspaced
    for name, counts, part, least, most, known in zip(
            ("character_distance", "word_distance"), found, (0, 1),
            (LEAST_CHARACTERS, LEAST_WORDS), (MOST_CHARACTER_DISTANCE, MOST_WORD_DISTANCE), (references, references.keys() & COMMON_WORDS)):
        has = np.array([lang in known for lang in langs], bool)
        out[name] = np.full(len(langs), np.nan)
        if has.any():
            out[name][has] = distance(counts[has], np.array([references[lang][part] for lang in langs if lang in known]))
        kept &= (counts.sum(1) < least) | ~has | (out[name] <= most)
    return out | {"base_failed": failed, "kept": kept & ~failed, "spared": kept}


def quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
            least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """The rules' counts, distances and verdict for each document, in one row each.

    Only the three named columns are read. A null text counts as empty and
    fails; a distance is null, and doesn't count, where the language is null or
    has fewer than ``least_documents`` documents to compare with.
    """
    references = language_references(docs, text_col, lang_col, least_documents)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in FIELDS.split(", ")]
        for batch in slices(batches):
            found = judged(batch.column("text"), batch.column("lang").to_pylist(), references)
            yield pa.record_batch({"id": batch.column("id")} | {n: pa.array(found[n], from_pandas=True) for n in names})

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    return texts.mapInArrow(judge, f"id {kind}, {FIELDS}").withColumnRenamed("id", id_col)


def keep_good(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
              least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """The documents that pass the rules, with all their columns as they were.

    Long texts in scripts without spaces stay too, though their number of words fails them.
    """
    references = language_references(docs, text_col, lang_col, least_documents)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            found = judged(batch.column(text_col), batch.column(lang_col).to_pylist(), references)
            yield batch.filter(pa.array(found["spared"]))

    return docs.mapInArrow(keep, docs.schema)
