"""Word pieces, phrases and whitening against a public library, brute force and a dense solver, on rows made up here."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from nearrepeat.llm import bpe, phrases, whitening
from nearrepeat.llm.jobs import table

RNG = random.Random(3)
LETTERS = "abcdeinghtros'é1Σ!. \n"
TEXTS = [None, "", " \n\t ", "Hello wORLD's <|endoftext|>x 123 ñandú ΟΔΟΣ", "<|startoftext|><|endoftext|>", "\x00\x1c a\x7fb", "é e ́",
         "the " * 5000, "theinga" * 3000, "日本語のテキスト 한국어",
         *("".join(RNG.choices(LETTERS, k=RNG.randint(1, 900))) for _ in range(200))] * 2


@pytest.fixture(scope="module", autouse=True)
def package_path(spark, data_dir):
    table(spark, f"{data_dir}/sf0.001", "documents")  # tells workers where the package lies


def test_word_pieces_equal_the_library(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, token_ids string, decoded string")
    got = {r.doc_id: (r.token_ids, r.decoded) for r in bpe.decode(bpe.encode(docs.repartition(3))).collect()}
    ids = [e.ids for e in library.encode_batch([t or "" for t in TEXTS], add_special_tokens=False)]
    assert got == {i: (x, library.decode(x, skip_special_tokens=False)) for i, x in enumerate(ids)}
    assert bpe.decode(bpe.encode(docs.limit(0))).collect() == []


def test_long_words_merge_like_short_ones():
    encoder = bpe.encoder(bpe.vocabulary(None))
    for _ in range(50):
        word = "".join(RNG.choices("theingarsou", k=RNG.randint(2, 60)))
        parts = [*encoder.inner[list(word[:-1].encode())].tolist(), int(encoder.last[ord(word[-1])])]
        merged, left = encoder.merge_short(np.array([parts]), np.array([len(parts)]))
        assert encoder.merge_long(parts) == merged[0, :left[0]].tolist()


def strongest_phrases(rows, support, longest, percent, top):
    """All phrases counted one by one."""
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate({c: c + 32 for c in range(65, 91)})):
            w = re.findall("[^\x20\x09]+", piece)
            words[lang] += len(w)
            counts[lang].update(tuple(w[i:i + k]) for k in range(1, longest + 1) for i in range(len(w) - k + 1))
    out = set()
    for lang, c in counts.items():
        found = {p: a for p, a in c.items() if len(p) > 1 and a >= support}
        inner = lambda p: (p[i:i + k] for k in range(2, len(p)) for i in range(len(p) - k + 1))
        within = {q for p, a in found.items() for q in inner(p) if 100 * a >= percent * found[q]}
        scored = []
        for p in found.keys() - within:
            score, _, l, r = min((2000000 * found[p] // (c[p[:k]] + c[p[k:]]), k, c[p[:k]], c[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -found[p], " ".join(p).encode(), l, r))
        out |= {(lang, i, p.decode(), -a, l, r, words[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)}
    return out


@pytest.mark.parametrize("shard_bytes", [500, phrases.SHARD_BYTES])
def test_phrases_equal_a_plain_count(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(phrases, "SHARD_BYTES", shard_bytes)
    words = ["A", "b", "cé", "dd", "e-e", "f", "G"]
    text = lambda: "".join(w + RNG.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ","]) for w in RNG.choices(words, [9, 5, 4, 3, 2, 1, 1], k=RNG.randint(0, 60)))
    rows = [(text(), RNG.choice(["en", "en", "de", None, "und"])) for _ in range(150)] + [(None, "en"), ("", "fr"), (" ,", "it"), ("b b b b b b b b", "de")] * 3
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "text string, lang string, phrase string, f int").repartition(3)
    got = phrases.collocations(spark, docs, support=7, top=40)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    want = strongest_phrases(rows, 7, 4, 80, 40)
    assert len(want) > 60 and set(map(tuple, got.collect())) == want
    assert phrases.collocations(spark, docs.limit(0)).collect() == []


def test_whitening_equals_a_dense_solver(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((300, 20)) * np.linspace(3, 0.2, 20)).astype(np.float32).tolist()
    vectors += vectors[:1] * 100
    odd = [None, [], [1.0, 2.0], [None] * 20, [float("nan")] * 20, [float("inf")] + [0.0] * 19]
    frame = spark.createDataFrame([(i, v, "clash") for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<float>, whitened string").repartition(3)
    got = whitening.whitened(frame).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(1024 * np.array(vectors)) + 100000
    centred, n = x - x.mean(0), len(x)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    white = centred @ directions[:, :-9:-1] / np.sqrt(values[:-9:-1])
    mine = got.whitened.to_numpy().reshape(n, 8)
    assert np.abs(mine * np.sign((mine * white).sum(0)) - white).max() < 1e-9
    assert np.allclose(got.explained[:8], values[:-9:-1] / values.sum(), rtol=1e-12) and got.identity_error.max() < 1e-9
    sums = [int(s) for s in x.sum(0)]
    assert [int(d) for d in got.deviation[::8]] == [sum((n * int(a) - s) ** 2 for a, s in zip(row, sums)) for row in x]


@pytest.mark.parametrize("vectors, components", [([], 0), ([[1.0, 2.0]], 0), ([[1.0, 2.0]] * 5, 0), ([[1.0, 2.0], [3.0, 2.0], [4.0, 2.0]], 1)])
def test_whitening_without_enough_variance(spark, vectors, components):
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    assert whitening.whitened(frame).count() == components * len(vectors)
