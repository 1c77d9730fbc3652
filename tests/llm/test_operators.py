"""The corpus operators against brute force and exact round trips, on small rows made up here."""

import io
import os
import random
import re
import struct
import time
import zipfile
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from nearrepeat.llm import (chat_windows, decontamination, html_wrappers, line_dedup, near_duplicates, packing, pii,
                            quality_rules, repeated_passages, web_archive)
from nearrepeat.llm.jobs import table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, n_words string, kept string"


def made_up_texts():
    """Random words with copies, edited copies, a shared passage and odd rows."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    base, passage = [text(80) + "\n" + text(30) for _ in range(12)], text(45)
    out = [None, "", " \n ", "one", "a b c d e", "a b c d e", "x " * 3000, *base, *base[:3]]
    for b in base[:8]:
        edited = b.split(" ")
        for _ in range(rng.randint(1, 5)):
            edited[rng.randrange(len(edited))] = "new"
        out.append(" ".join(edited))
    return out + [text(20) + " " + passage + " " + text(20) for _ in range(4)]


TEXTS = made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    table(spark, f"{data_dir}/sf0.001", "documents")  # tells workers where the package lies
    return spark.createDataFrame([(i, t, "en" if i % 3 else None, "clash", "clash") for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)


def shingles(text):
    w = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return set(zip(*(w[i:] for i in range(5)))) if len(w) >= 5 else {tuple(w)} if w else set()


def linked(sets, percent):
    parent = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = parent[i], parent[j]
                parent = [min(x, y) if p in (x, y) else p for p in parent]
    return parent


def test_near_duplicates_equal_all_pairs(spark, docs):
    sets = [shingles(t) for t in TEXTS]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(spark, docs).collect()}
    assert got == {i: (len(sets[i]), c, c == i) for i, c in enumerate(linked(sets, 75))}


def one_word_apart(a, b):
    """Whether a word of at most a quarter of its line was replaced, added or left out."""
    x, y = sorted((a.split(), b.split()), key=len)
    if len(y) - len(x) > 1 or len(x) < 2:
        return False
    short = lambda w, line: 4 * len(w.encode()) <= len(line.encode())
    longer = max((a, b), key=lambda t: len(t.split()))
    if len(x) < len(y):
        return any(x == y[:i] + y[i + 1:] and short(y[i], longer) for i in range(len(y)))
    differ = [i for i in range(len(x)) if x[i] != y[i]]
    return len(differ) == 1 and all(short(t.split()[differ[0]], t) for t in (a, b))


def linked_lines(lines):
    sets = [{line[k:k + 8] for k in range(len(line) - 7)} for line in lines]
    parent = list(range(len(lines)))
    for i, a in enumerate(lines):
        for j, b in enumerate(lines[:i]):
            if a == b or min(len(a), len(b)) >= 20 and (
                    100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]) or one_word_apart(a, b)):
                x, y = parent[i], parent[j]
                parent = [min(x, y) if p in (x, y) else p for p in parent]
    return parent


def test_short_and_slightly_edited_lines_are_repeats(spark, docs):
    # Notices made up for the test.
    texts = ["Read more.\nThe library opens at nine on day 14 of this month for all members.\n\nChapter 1",
             "Read more.\nThe library opens at nine on day 27 of this month for all members.\n\nChapter 2",
             "The library opens at nine on day 14 of this month for all new members.\nThe library opens at noon and closes early today.",
             "We open the doors of the old mill every Sunday morning.\nWe open doors of the old mill every Sunday morning."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {tuple(r) for r in line_dedup.repeated_lines(spark, rows).collect()} == {(1, 0, 0, 0), (1, 1, 0, 1), (2, 0, 0, 1), (3, 1, 3, 0)}


def test_repeated_lines_equal_all_pairs(spark, docs):
    lines = [(i, n, line) for i, t in enumerate(TEXTS) for n, line in enumerate((t or "").split("\n")) if line.strip()]
    found = linked_lines([line for *_, line in lines])
    want = {(*lines[i][:2], *lines[c][:2]) for i, c in enumerate(found) if c != i}
    removed = line_dedup.repeated_lines(spark, docs)
    assert {tuple(r) for r in removed.collect()} == want
    left = line_dedup.without_lines(docs, removed)
    gone = {w[:2] for w in want}
    assert left.columns == docs.columns
    assert {r.doc_id: r.text for r in left.collect()} == {
        i: t and "\n".join(x for n, x in enumerate(t.split("\n")) if (i, n) not in gone) for i, t in enumerate(TEXTS)}


def test_sets_made_to_one_pattern_are_hardly_compared():
    rng = np.random.default_rng(5)
    sets = [np.unique(np.concatenate([np.arange(40), rng.integers(100, 1 << 40, 20)])) for _ in range(300)]
    sets += [np.append(s[1:], 99) for s in sets[:30]]  # these are similar to the first ones
    overlaps = near_duplicates.SetOverlaps(np.concatenate(sets), np.cumsum([0, *map(len, sets)]), 85)
    everyone = np.arange(len(sets))
    compared = 0
    for i, own in enumerate(sets):
        compared += int(overlaps.comparable(i, everyone).sum())
        similar = [100 * len(np.intersect1d(own, s)) >= 85 * len(np.union1d(own, s)) for s in sets]
        assert overlaps(i, everyone).tolist() == similar
    assert compared < 3 * len(sets)


def test_repeated_passages_equal_window_counts(docs):
    words = [WORD.findall(t or "") for t in TEXTS]
    counts = Counter(tuple(w[k:k + 35]) for w in words for k in range(len(w) - 34))
    for r in repeated_passages.without_repeats(docs).collect():
        w = words[r.doc_id]
        gone = {p for k in range(len(w) - 34) if counts[tuple(w[k:k + 35])] > 1 for p in range(k, k + 35)}
        assert (r.n_words, r.n_removed, r.kept_text) == (len(w), len(gone), " ".join(x for p, x in enumerate(w) if p not in gone))


@pytest.mark.parametrize("block", [20_000_000, 60])
def test_benchmark_words_equal_brute_force(spark, docs, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_CHARACTERS", block)
    w = TEXTS[7].split()
    items = [(1, " ".join(w[5:25]).upper()), (2, " ".join(w[20:23])), (3, None), (4, "... !"), (None, " ".join(w[40:52])), (1, "one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate({c: c + 32 for c in range(65, 91)}))
    got = {r.doc_id: (r.n_words, r.hit_words, r["items"]) for r in decontamination.occurrences(docs, benchmark).collect()}
    clean = {r.doc_id for r in decontamination.keep_clean(docs, benchmark).collect()}
    for i, text in enumerate(TEXTS):
        own, hit, names = split(text), set(), set()
        for item, t in items:
            x = split(t)
            n = min(10, len(x))
            for k in range(len(x) - n + 1 if n else 0):
                for p in range(len(own) - n + 1):
                    if own[p:p + n] == x[k:k + n]:
                        hit |= set(range(p, p + n))
                        names |= {str(item)} if item is not None else set()
        if hit or i in got:
            assert got[i] == (len(own), sorted(hit), sorted(names))
        assert (i in clean) == (not hit)


def test_quality_counts_and_verdict(docs):
    got = {r.doc_id: r for r in quality_rules.quality(docs).collect()}
    assert len(got) == len(TEXTS) and not got[0].kept and got[7].kept
    assert got[6].n_repeat_words == 3000 and got[6].base_failed
    assert {r.doc_id for r in quality_rules.keep_good(docs).collect()} == {i for i, r in got.items() if r.kept}


def test_long_texts_without_common_words_are_rejected(spark, docs):
    rng = random.Random(4)
    # Each text has the share of common words that ordinary English has; the last is a made-up word list.
    names = ["".join(rng.choices("bcdfglmnprst", k=3)) + "a" + rng.choice("klmnprst") for _ in range(900)]
    ordinary = [" ".join(rng.choice(ENGLISH[:20]) if rng.random() < 0.3 else rng.choice(names) for _ in range(200)) for _ in range(60)]
    rows = list(enumerate([*ordinary, " ".join(rng.sample(names, 200))]))
    table = spark.createDataFrame([(*r, "en") for r in rows], "doc_id long, text string, lang string")
    assert {r.doc_id for r in quality_rules.quality(table).collect() if not r.kept} == {60}


def prose(rng, words, n=120):
    return " ".join(rng.choice(words) + rng.choice(words) if i % 3 else rng.choice(words) for i in range(n))


ENGLISH = "the of and to in is that it was for on are with as this be by from or a house river letter morning garden".split()


def test_every_language_is_compared_with_its_own_documents(spark, docs):
    rng = random.Random(3)
    russian = "дом река письмо утро сад дорога город вечер книга окно зима лето поле лес море".split()
    rows = [(prose(rng, ENGLISH), "en") for _ in range(80)] + [(prose(rng, russian), "ru") for _ in range(40)]
    rows += [("".join(rng.choices("天地人山水火木金土日月星雨雪风云花草", k=300)), "zh"), (prose(rng, russian), None), ("#$% &|< " * 9 + prose(rng, list("0123456789"), 150), "ru")]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string")
    # Text without spaces has too few words to pass the rules, but stays in the corpus.
    assert {r.doc_id for r in quality_rules.quality(table).collect() if not r.kept} == {120, 122}
    assert {*range(len(rows))} - {r.doc_id for r in quality_rules.keep_good(table).collect()} == {122}


def test_quality_counts_equal_a_plain_count(spark, docs):
    rng = random.Random(6)
    texts = [*TEXTS, *("".join(rng.choices(["a", "b", "é#", "<c>", " ", " ", " ", "\n", "\t"], k=rng.randint(0, 120))) for _ in range(200))]
    table = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    for r in quality_rules.quality(table).collect():
        text = texts[r.doc_id] or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        again = {p for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for p in range(k, k + 5)}
        failed = len(words) < 10 or 100 * len(again) > 20 * len(words)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed, r.kept) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again), failed, not failed)


def test_packing_keeps_every_token_once(docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found, room = {}, {}
    for r in packing.pack(docs, capacity=256).collect():
        found.setdefault(r.doc_id, []).append((r.start, np.frombuffer(r.token_ids, "<u4").tolist()))
        room.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(TEXTS):
        assert sum((ids for _, ids in sorted(found[i])), []) == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    for pieces in room.values():
        ends = [a + n for a, n in sorted(pieces)]
        assert [a for a, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 256


def test_added_tokens_in_texts_have_their_own_id(spark, docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["one  <|endoftext|>  two<|endoftext|><|endoftext|>\n", "<|endoftext|>", "<|endoftext|" + " " * 60000 + "<|endoftext|> x"]
    got = {r.doc_id: np.frombuffer(r.token_ids, "<u4").tolist() for r in packing.pack(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), capacity=1 << 17).collect()}
    assert got == {i: tokenizer.encode(t, add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    assert got[1] == [50256, 1]


def test_first_fit_decreasing_takes_the_first_bin_with_room():
    assert packing.first_fit_decreasing(np.array([6, 5, 4, 3, 2]), 10).tolist() == [0, 1, 0, 1, 1]


def test_disguised_identifiers_map_back_to_the_source():
    # Addresses and numbers made up for the test.
    text = "ask john at example dot com, j@b.org or plus one four one five five five five two six seven one"
    plain = pii.plain_spans(text)
    assert [text[s:e] for s, _, e in plain] == ["j@b.org"]
    assert [(pii.KINDS[k], text[s:e]) for s, k, e in pii.disguised_spans(text, plain)] == [
        ("email", "john at example dot com"), ("phone", text[text.index("plus"):])]
    assert pii.disguised_spans("meet at noon dot one by one", []) == []


@pytest.mark.parametrize("kind, hidden", [
    # Addresses and numbers made up for the test, each in one disguise.
    ("phone", "+1 four one 5 555 0132"), ("phone", "plus 14155550132"), ("phone", "+1 (four) 155 550132"), ("ip", "192.168.one.7"),
    ("card", "4111  1111  1111  1111"), ("email", "john (at) example.com"), ("email", "john@example dot com"), ("email", "jоhn@example.com")])
def test_each_disguise_is_undone_without_others(kind, hidden):
    text = f"write or call {hidden}, thanks"
    plain = pii.plain_spans(text)
    found = [(pii.KINDS[k], text[s:e]) for s, k, e in [*plain, *pii.disguised_spans(text, plain)]]
    assert (kind, hidden) in found


def test_plain_identifiers_equal_the_patterns():
    rng = random.Random(8)
    email, phone = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
    ip, card = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), re.compile(r"[0-9]([\x20-]?[0-9])+")
    digits = lambda s: re.sub("[^0-9]", "", s)
    luhn = lambda d: sum(sum(divmod(int(x) * (1 + i % 2), 10)) for i, x in enumerate(reversed(d))) % 10 == 0
    tests = (lambda s: True, lambda s: all(int(p) <= 255 for p in s.split(".")), lambda s: 12 <= len(digits(s)) <= 19 and luhn(digits(s)),
             lambda s: 9 <= len(digits(s)) <= 15)
    for _ in range(3000):
        text = "".join(rng.choices(rng.choice(["a@.-b", "0123.", "0123456789 -", "+12 (3)-.4a", "a1@.+ -2"]), k=rng.randint(1, 60)))
        want = sorted((m.start(), k, m.end()) for k, p in enumerate((email, ip, card, phone)) for m in p.finditer(text) if tests[k](m[0]))
        assert pii.plain_spans(text) == want, text


def test_long_numbers_and_columns_are_no_identifiers():
    assert pii.plain_spans("0" * 5000 + ".0.0.999") == []
    column = "4111\n1111\n1111\n1111"  # a well-known test number, cut into lines
    assert pii.disguised_spans(column, pii.plain_spans(column)) == []


def test_broken_and_self_closing_tags(spark, docs):
    pages = ['<article><p>a<svg class="i"/>b<p>c</article>', "<article><template-card>a</template-card>b<p>c</article>", "ab<p>c<!-- x > y", "ab<p>c<script>x > y"]
    assert [html_wrappers.stream(p)[1] for p in pages] == [["ab", "c"]] * 4
    begun = time.time()
    assert html_wrappers.stream("<p>a " + "<a " * 350_000)[1][0].startswith("a <a <a")
    assert time.time() - begun < 5


def test_wrappers_read_the_article_only(spark, docs):
    page = ("<html><body><nav><ul>{}</ul></nav><article><h1>T{}</h1>{}{}</article><footer>f</footer></body>")
    rows = [(i, f"http://h.example/{i}", page.format("<li>m" * (i + 1), i, f"<p>a &amp; <b>b</b>\n{i}" * (i % 3), "<aside>x</aside>" * (i % 2)))
            for i in range(6)] + [(6, None, None), (7, "no url", "<p>a<script>x</script> <p>b < c")]
    got = {r.page_id: r.text for r in html_wrappers.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: "\n".join([f"T{i}", *[f"a & b {i}"] * (i % 3)]) for i in range(6)} | {6: "", 7: "a\nb < c"}


@pytest.mark.parametrize("end", ["</p>", ""])
def test_marked_paragraphs_end_where_the_next_block_begins(spark, docs, end):
    page = "<article>{}<h2>a</h2><ul><li>b<li class=ad><p>x<p>x</li><li>c</ul><blockquote>d</blockquote><p>e</article>"
    rows = [(i, f"http://h.example/{i}", page.format(f'<p class="ad">x{end}' * (i % 2))) for i in range(4)]
    got = html_wrappers.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == dict.fromkeys(range(4), "a\nb\nc\nd\ne")


def test_fixed_texts_are_left_out_where_pages_differ_in_structure(spark, docs):
    bodies = ["<h2>h{0}</h2><p>a{0}<p>b{0}", "<h2>h{0}</h2><p>a{0}<h2>i{0}</h2><p>b{0}"]
    rows = [(i, f"http://h.example/{i}", f"<body><div>All rights reserved</div>{bodies[i > 0].format(i)}<div>Call us</div></body>") for i in range(8)]
    got = html_wrappers.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()
    assert {r.page_id: r.text.split("\n") for r in got} == {i: [f"h{i}", f"a{i}", *[f"i{i}"] * (i > 0), f"b{i}"] for i in range(8)}


def test_chat_windows_round_trip(spark, docs):
    # Made-up turns; some contain the template's own markers.
    turns = [("system", "be brief"), *[(("user", "assistant")[i % 2], f"\\### user: </turn>\n {i} " + "word " * 40) for i in range(12)]]
    rows = spark.createDataFrame([(1, i, *t) for i, t in enumerate(turns)] + [(2, None, None, None)], "conv_id long, turn long, role string, text string")
    found = chat_windows.chat_windows(rows, budget=200, history=70).orderBy("conv_id", "window").collect()
    read, targets = [], []
    for w in (w for w in found if w.conv_id == 1):
        held = [t[2:] for t in chat_windows.parsed(w.text)]
        assert held[0] == turns[0]
        read += held[w.repeated:]
        targets += [chat_windows.unescaped(w.text[s.first:s.last]) for s in w.loss]
    assert read == turns and targets == [t for r, t in turns if r == "assistant"] and len(found) > 4


def test_a_turn_that_does_not_fit_beside_the_system_turn_stands_without_it():
    system, long, short = ("system", "s"), ("user", "long"), ("assistant", "short")
    found = list(chat_windows.windows([(system, 900), (long, 500), (short, 50)], budget=1024, history=100))
    assert found == [([system], 0), ([long, short], 0)]


def test_rows_that_repeat_stay_apart_however_large_the_benchmark(spark, monkeypatch):
    passage = "one two three four five six seven eight nine ten eleven"
    rows = [(1, passage), (1, passage), (1, "other"), (2, None), (2, None), (None, passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(n, f"{passage} {n}") for n in range(6)], "item_id long, text string")
    told = lambda: sorted(map(str, decontamination.occurrences(docs, benchmark).collect()))
    once = told()
    monkeypatch.setattr(decontamination, "BLOCK_CHARACTERS", 60)
    assert told() == once and len(once) == len(rows)


def test_archives_round_trip(spark, docs, tmp_path):
    same = "<p>" + "same " * 30
    rows = [(3, "http://a/\n", same), (1, None, same), (2, "http://b", "short"), (4, "http://c", "short"), (5, "http://d", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {int(r.record_id.rpartition(":")[2]): r for r in web_archive.read_archives(web_archive.write_archives(spark, pages, str(tmp_path))).collect()}
    assert {i: (r.record_type, r.payload_length, r.payload and r.payload.decode()) for i, r in got.items()} == {
        1: ("response", len(same), same), 3: ("revisit", len(same), None), 2: ("response", 5, "short"),
        4: ("response", 5, "short"), 5: ("response", 0, b"")}
    assert got[3].refers_to == got[1].record_id


def test_members_of_a_zip64_directory():
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as z:
        z.writestr("a.txt", "hello")
        z.comment = b"a comment"
    plain = data.getvalue()
    assert web_archive.members(io.BytesIO(plain), len(plain))["a.txt"][1] == 5
    end = plain.rindex(web_archive.END)
    size, start = struct.unpack_from("<II", plain, end + 12)
    wide = struct.pack("<4sQHHIIQQQQ", web_archive.END64, 44, 45, 45, 0, 0, 1, 1, size, start)
    locator = struct.pack("<4sIQI", web_archive.LOCATOR64, 0, end, 1)
    full = plain[:end] + wide + locator + struct.pack("<4sHHHHIIH", web_archive.END, 0, 0, 0xFFFF, 0xFFFF, 0xFFFFFFFF, 0xFFFFFFFF, 0)
    at, length = web_archive.members(io.BytesIO(full), len(full))["a.txt"]
    assert full[at:at + length] == b"hello"


def test_empty_tables_give_empty_results(spark, docs, tmp_path):
    none = spark.createDataFrame([], SCHEMA)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    removed = line_dedup.repeated_lines(spark, none)
    for found in (
            quality_rules.quality(none), quality_rules.keep_good(none), pii.identifiers(none), html_wrappers.main_texts(pages),
            packing.pack(none), chat_windows.chat_windows(turns, budget=200, history=70), near_duplicates.near_duplicates(spark, none),
            web_archive.read_archives(web_archive.write_archives(spark, pages, str(tmp_path))),
            decontamination.occurrences(none, benchmark), decontamination.keep_clean(none, benchmark),
            repeated_passages.without_repeats(none), removed, line_dedup.without_lines(none, removed)):
        assert found.collect() == []
    assert decontamination.keep_clean(docs, benchmark).count() == len(TEXTS)


def test_pipeline_drops_copies_and_benchmark_texts_and_keeps_clean_ones(spark, docs, tmp_path):
    documents = docs.select("doc_id", "text", "lang", F.length("text").cast("long").alias("n_chars"), "kept")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    item = " ".join(TEXTS[8].split()[5:25])
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    unique = {7, *range(9, 19), *range(len(TEXTS) - 4, len(TEXTS))}
    assert unique <= left and not left & {*range(7), 8, 19, 20, 21}
