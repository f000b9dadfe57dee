"""The text-corpus operators against brute force, exact round trips and planted cases.

All texts are made up for the tests.
"""

from __future__ import annotations

import gzip
import io
import os
import random
import time
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from eddy.llm.components import connected_components
from eddy.llm.decontaminate import find_leaks
from eddy.llm.fuzzy_lines import _buckets, line_groups, remove_fuzzy_lines
from eddy.llm.html_blocks import blocks
from eddy.llm.main_text import extract_main_text
from eddy.llm.ngram_jaccard import similar_documents
from eddy.llm.packing import pack_documents
from eddy.llm.quality import judge_quality
from eddy.llm.repeated_passages import remove_repeated_passages
from eddy.llm.toxicity import score_toxicity
from eddy.llm.url_filter import count_sequences, filter_urls
from eddy.llm.warc import read_archive, read_archives, record_bytes, store_records, write_archives
from eddy.session import run_dir


def words(rng: random.Random, n: int, kinds: int = 3000) -> list[str]:
    return [f"w{rng.randrange(kinds)}" for _ in range(n)]


def letters(word: str) -> str:
    """The word with letters for digits, as lines that differ in digits only are equal to some operators."""
    return word.translate(str.maketrans("0123456789", "abcdefghij"))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Odd rows, copies, near copies of a text, a shared passage and a long run of one word."""
    rng = random.Random(5)
    base, passage = words(rng, 120), words(rng, 30)
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, "one"), (6, "one two"), (7, "la " * 300)]
    for k in range(30):
        near = list(base)
        for _ in range(rng.randint(0, 4)):
            near[rng.randrange(len(near))] = f"x{rng.randrange(999)}"
        rows.append((10 + k, " ".join(near)))
    rows += [(50 + k, " ".join(words(rng, 40) + passage + words(rng, 25))) for k in range(12)]
    return rows + [(70, rows[10][1]), (70, rows[10][1]), (None, " ".join(words(rng, 60)))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", 0) for i, t in texts], "doc_id long, text string, lang string, row int")


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{k: 1 for k in range(2, 41)}, **{k: 100 for k in range(101, 130)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_similar_documents_equal_brute_force(docs, texts, width, percent):
    sets = []
    for _, text in texts:
        w = (text or "").split()
        sets.append({tuple(w[i:i + width]) for i in range(max(len(w) - width + 1, 1))} if w else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((i for (i, _), h in zip(texts, group, strict=True) if h == g and i is not None), default=None) for g in group}
    want = Counter((i, len(s), least[g]) for (i, _), s, g in zip(texts, sets, group, strict=True))
    assert Counter(map(tuple, similar_documents(docs, width=width, percent=percent).collect())) == want


def test_repeated_passages_equal_brute_force(docs, texts):
    width, seen, want = 20, {}, Counter()
    order = sorted(texts, key=lambda r: (r[0] is not None, r[0] or 0))
    for i, text in order:
        w = (text or "").split()
        for k in range(len(w) - width + 1):
            seen.setdefault(tuple(w[k:k + width]), (i, k))
    for i, text in texts:
        w = (text or "").split()
        gone = {j for k in range(len(w) - width + 1) if seen[tuple(w[k:k + width])] != (i, k) for j in range(k, k + width)}
        left = " ".join(x for j, x in enumerate(w) if j not in gone)
        want[(i, left, len(w), len(gone), sha256(left.encode()).hexdigest())] += 1
    assert Counter(map(tuple, remove_repeated_passages(docs).collect())) == want


def test_packing_holds_every_token_once(docs, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = pack_documents(docs, size=256).collect()
    want = Counter((i, len(ids), tuple(ids)) for i, t in texts for ids in [tokenizer.encode(t or "", add_special_tokens=False).ids + [1]])
    assert sum(p.length for p in pieces) == sum(n * c for (_, n, _), c in want.items())
    for p in pieces:
        assert any(i == p.doc_id and n == p.doc_tokens and list(ids[p.start:p.start + p.length]) == p.ids for i, n, ids in want)
    filled = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert filled[p.sequence_id] == p.offset
        filled[p.sequence_id] += p.length
    assert all(n & (n - 1) == 0 for n in filled.values())


def test_leaks_with_replaced_words_are_found(spark):
    rng = random.Random(3)
    item, other = words(rng, 30), words(rng, 18)
    changed = [w if k % 11 != 5 else "new" for k, w in enumerate(item)]
    rows = [(1, " ".join(words(rng, 50) + item + words(rng, 9))), (2, " ".join(words(rng, 7) + changed).upper()),
            (3, ", ".join(other)), (4, " ".join(words(rng, 400))), (5, None), (6, ""), (3, ", ".join(other))]
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                       spark.createDataFrame([(8, " ".join(item)), (9, " ".join(other)), (10, "too short"), (11, None)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.begins_at, r.n_matched) for r in found.collect()} == {(1, 8, 50, 30), (2, 8, 7, 27), (3, 9, 0, 18)}


def test_leaks_are_found_wherever_a_fifth_of_the_words_is_replaced(spark):
    rng, items, rows = random.Random(5), [], []
    for k in range(300):
        item = words(rng, 12 + k % 9)
        items.append((k, " ".join(item)))
        for at in rng.sample(range(len(item)), len(item) // 5):
            item[at] = "new"
        rows.append((k, " ".join(words(rng, k % 4) + item + words(rng, k % 3))))
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(k, k) for k in range(300)}


def test_fuzzy_lines_keep_the_first(spark):
    line = " ".join(f"word{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(80))
    rows = [(2, f"short\n{line.upper()}!\nown line of the second text here"), (1, f"first\n{line}"), (3, "short"), (4, None), (5, line)]
    got = {r.doc_id: (r.text, r.lines_removed) for r in remove_fuzzy_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (f"first\n{line}", 0), 2: ("short\nown line of the second text here", 1), 3: ("", 1), 4: (None, 0), 5: ("", 1)}


def test_short_lines_go_only_if_equal(spark):
    rows = [(1, "Read more!\nPage 1\n\n--"), (2, "read more\nPage 2\n\n--"), (3, "Read\nPage 1")]
    got = {r.doc_id: r.text for r in remove_fuzzy_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "Page 2\n\n--", 3: "Read"}


@pytest.mark.parametrize("edit", ["replace", "delete", "insert"])
def test_fuzzy_lines_find_every_kind_of_edit(spark, edit):
    rng, rows = random.Random(9), []
    for k in range(600):
        line = words(rng, rng.choice([6, 10, 20, 40]))
        near = list(line)
        for at in sorted(rng.sample(range(len(line)), len(line) // 5), reverse=True):
            near[at:at + 1] = {"replace": ["new"], "delete": [], "insert": [near[at], "new"]}[edit]
        rows += [(2 * k, " ".join(map(letters, line))), (2 * k + 1, " ".join(map(letters, near)))]
    got = {r.doc_id: r.lines_removed for r in remove_fuzzy_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert not any(got[2 * k] for k in range(600))
    assert sum(got[2 * k + 1] for k in range(600)) >= 582


def test_fuzzy_lines_find_replaced_words(spark):
    rng, rows = random.Random(8), []
    for k in range(400):
        line = words(rng, rng.randint(10, 80))
        near = list(line)
        for at in rng.sample(range(len(line)), len(line) // 10):
            near[at] = f"x{chr(97 + rng.randrange(26))}"
        rows += [(2 * k, " ".join(map(letters, line))), (2 * k + 1, " ".join(map(letters, near)))]
    got = {r.doc_id: r.lines_removed for r in remove_fuzzy_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert not any(got[2 * k] for k in range(400))
    assert sum(got[2 * k + 1] for k in range(400)) >= 390


def test_near_lines_are_found_wherever_their_words_differ(spark):
    """Every fifth word is replaced, which leaves few runs of words in common."""
    rng, rows = random.Random(10), []
    for k in range(600):
        line = list(map(letters, words(rng, 40)))
        near = [letters(f"z{k}x{i}") if i % 5 == 4 else word for i, word in enumerate(line)]
        rows += [(2 * k, " ".join(line)), (2 * k + 1, " ".join(near))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in remove_fuzzy_lines(docs).where("lines_removed > 0").collect()} == set(range(1, 1200, 2))


def lines_with_a_common_phrase() -> list[tuple[int, str]]:
    """90 lines that quote one phrase; near copies with ids from 1000 share no other run of four words with theirs."""
    rows = []
    for k in range(90):
        line = "scih tcih ucih vcih".split() + [letters(f"w{k}x{i}") for i in range(12)]
        rows.append((k, " ".join(line)))
        for at in (4, 8, 12):
            line[at] = letters(f"y{k}x{at}")
        if k % 3 == 0:
            rows.append((1000 + k, " ".join(line)))
    return rows


def test_near_lines_are_found_if_all_they_share_is_a_crowded_phrase(spark):
    docs = spark.createDataFrame(lines_with_a_common_phrase(), "doc_id long, text string")
    assert {r.doc_id for r in remove_fuzzy_lines(docs).where("lines_removed > 0").collect()} == {1000 + k for k in range(0, 90, 3)}


def test_archives_round_trip(spark):
    page = "<p>" + "é" * 90
    rows = [(3, "http://a.example/", page), (1, None, page), (2, "u", "x"), (4, "u", "x"), (5, "u", None), (None, "u", page)]
    archives = write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), run_dir(spark, "test"))
    got = {(r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in read_archives(archives).collect()}
    assert got == {(1, "response", None, 183), (3, "revisit", 1, 183), (None, "revisit", 1, 183), (2, "response", None, 1),
                   (4, "response", None, 1), (5, "response", None, 0)}


class File(io.BytesIO):
    def size(self):
        return len(self.getvalue())


def test_archives_are_read_by_many_tasks_and_gaps_are_logged(spark, tmp_path):
    """One of 40 archives is damaged on purpose."""
    rows = [(k, "u", f"page {k} " * 30) for k in range(400)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(40)
    archives = write_archives(pages, f"file://{tmp_path}/archives").cache()
    assert archives.count() == 40
    path = min(r.archive for r in archives.collect()).removeprefix("file://")
    with open(path, "r+b") as file:
        file.seek(40)
        file.write(b"?" * 20)
    assert read_archives(archives).select(F.spark_partition_id()).distinct().count() > 20
    kept = store_records(archives, f"{tmp_path}/records")
    gaps = spark.read.parquet(f"{tmp_path}/records").where("quarantined = 'true'").collect()
    assert [(g.archive.removeprefix("file://"), g.begin) for g in gaps] == [(path, 0)] and gaps[0].end > 60 and gaps[0].reason
    assert kept.select("page_id").distinct().count() == kept.count() == 399


@pytest.mark.parametrize("packed", [False, True])
def test_record_headers_can_have_any_length(packed):
    urls = ["u" * n for n in (10, 65_400, 65_536, 3_000_000, 20)]
    records = [record_bytes({"WARC-Type": "resource", "WARC-Target-URI": url}, b"text") for url in urls]
    found = list(read_archive(File(b"".join(gzip.compress(r) if packed else r for r in records))))
    assert [(r.reason, r.headers.get("warc-target-uri"), r.payload) for r in found] == [("", url, b"text") for url in urls]


@pytest.mark.parametrize("packed", [False, True])
def test_damaged_archives_lose_only_damaged_records(packed):
    rng = random.Random(1)
    payloads = [f"payload {k} ".encode() * 30 for k in range(20)]
    records = [record_bytes({"WARC-Type": "resource", "WARC-Payload-Digest": f"sha256:{sha256(p).hexdigest()}"}, p) for p in payloads]
    members = [gzip.compress(r) if packed else r for r in records]
    for _ in range(60):
        data = bytearray(b"".join(members))
        at, n = rng.randrange(len(data)), rng.randint(1, 200)
        data[at:at + n] = rng.choice([b"", rng.randbytes(n)])
        found = list(read_archive(File(bytes(data))))
        assert [r.begin for r in found] == [0, *(r.end for r in found[:-1])] and found[-1].end == len(data)
        assert {r.payload for r in found if not r.reason} >= {p for p, m in zip(payloads, members, strict=True) if m in data}


def test_url_rules_and_models(spark):
    rules = [("allow", "org/"), ("block", "example.org/ads/")]
    urls = [f"http://s{k}.org/reading/room/{k}" for k in range(40)] + [f"http://s{k}.example.org/ads/casino{k}" for k in range(40)]
    urls += ["http://new.net/reading/room/7", "http://new.net/ads/casino9", "HTTP://X.ORG", "x.org/", None, ""]
    got = {r.url_id: r for r in filter_urls(spark.createDataFrame(list(enumerate(urls)), "url_id int, url string"), rules, "url_id").collect()}
    assert len(got) == len(urls)
    assert (got[0].rule, got[0].verdict, got[41].rule, got[41].verdict) == ("org/", "allow", "example.org/ads/", "block")
    assert (got[80].rule, got[80].verdict, got[81].verdict) == (None, "allow", "block")
    assert (got[82].host, got[82].path, got[82].rule) == ("x.org", "", None)
    assert all((got[k].host, got[k].path) == ("", "") for k in (83, 84, 85))


def test_url_sequences_are_counted_apart(spark):
    rng = random.Random(10)
    urls = ["".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(100)) for _ in range(4000)]
    rows = [(url, "allow" if k % 2 else "block") for k, url in enumerate(urls)]
    counts = count_sequences(spark.createDataFrame(rows, "url string, verdict string"))
    want = len({("\x02\x02\x02" + url)[k:k + 4] for url in urls for k in range(100)})
    assert counts.where("part = 'next4'").count() == want > 1 << 18


def test_quality_counts_and_verdict(spark):
    rng = random.Random(2)
    prose = [(k, " ".join(rng.choice(["house", "river", "walking", "under", "morning", "light", "between", "garden"]) + rng.choice("abcdefg")
                          for _ in range(rng.randint(80, 120))), "en") for k in range(90, 490)]
    odd = [(1, "a b c a b c\n\na b c a b c", "en"), (2, None, None), (3, " ".join(prose[0][1].split()[:60]).replace(" ", "### "), "en")]
    got = {r.doc_id: r for r in judge_quality(spark.createDataFrame(prose + odd, "doc_id long, text string, lang string")).collect()}
    assert (got[1].n_words, got[1].word_chars, got[1].n_dup_lines, got[1].n_repeat_words, got[1].base_failed) == (12, 12, 1, 12, True)
    assert (got[2].n_words, got[2].kept) == (0, False)
    assert sum(got[k].kept for k in range(90, 490)) >= 396 and not got[3].kept


def test_quality_bands_hold_against_much_junk_and_for_few_documents(spark):
    rng, rows = random.Random(6), []

    def text(n: int, junk: bool) -> str:
        prose = [rng.choice(["house", "river", "walking", "under", "morning", "light", "between", "garden"]) + rng.choice("abcdefg") for _ in range(n)]
        return " ".join("".join(rng.choice("#qxz0~^") for _ in w) if junk else w for w in prose)
    rows += [(k, text(100, k % 10 < 3), "en") for k in range(400)]
    rows += [(k, text(100, k % 10 < 3), "xx") for k in range(400, 410)]
    rows += [(k, text(3000, k % 10 < 3), "en") for k in range(410, 420)]
    got = {r.doc_id: r.kept for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert not any(got[k] for k in range(420) if k % 10 < 3)
    assert sum(got[k] for k in range(400) if k % 10 >= 3) >= 277 and all(got[k] for k in range(400, 410) if k % 10 >= 3)


def test_toxicity_on_held_out_texts(spark):
    rng, rows = random.Random(4), []
    for k in range(600):
        text = words(rng, 60, 400)
        if k % 5 == 0:
            text[rng.randrange(60)] = rng.choice(["blockhead", "nitwit", "dunderhead"])
        rows.append((k, " ".join(text), int(k % 5 == 0)))
    rows += [(900, None, None), (901, "", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    fold = F.crc32(F.col("id").cast("string").cast("binary")) % 4
    scored = score_toxicity(table.drop("toxic"), table.select("doc_id", "toxic"), fold.isin(0, 1), fold == 3)
    held = scored.join(table, "doc_id").where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2).where("toxic IS NOT NULL")
    right = np.array([r.predicted == r.toxic for r in held.collect()])
    assert len(right) > 100 and right.mean() > 0.97
    assert scored.count() == len(rows)


def test_toxicity_of_long_texts_and_of_rarer_expressions(spark):
    """The texts are made up: toxic ones repeat one expression and hold another one once; long ones hardly hold any."""
    rng, rows = random.Random(7), []
    for k in range(600):
        text = words(rng, 60, 400)
        if k % 5 == 0:
            text[:4] = ["blockhead", "blockhead", "blockhead", "nitwit"]
        rows.append((k, " ".join(text), int(k % 5 == 0)))
    rows += [(1000 + k, " ".join([*words(rng, 30_000, 400), *["nitwit"] * 3]), None) for k in range(3)]
    rows += [(2000 + k, " ".join([*words(rng, 40, 400), "nitwit"]), None) for k in range(20)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = score_toxicity(table.drop("toxic"), table.select("doc_id", "toxic"), F.col("id") % 2 == 0, F.col("id") % 2 == 1)
    got = {r.doc_id: r for r in scored.collect()}
    clean = [got[k].score for k in range(600) if k % 5]
    assert not any(got[1000 + k].predicted for k in range(3))
    assert all(got[2000 + k].score > max(clean) for k in range(20))


def test_main_text_of_a_page(spark):
    page = ("<html><head><title>t</title></head><body><nav><a href=/>home</a></nav><article><h1>A day &amp; a night</h1><script>x('<p>')</script>"
            "<p>It rained\n  all <b>m</b>orning.<p>Then it stopped, and people came out again.</article>"
            "<div class=comments><p>i agree with this</p></div><footer>© all rights reserved</footer></body></html>")
    got = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(spark.createDataFrame([(1, "u", page), (2, None, None)], "page_id long, url string, html string")).collect()}
    text = "A day & a night It rained all morning. Then it stopped, and people came out again."
    assert got == {1: (text, len(text)), 2: ("", 0)}


@pytest.mark.parametrize("before", ["<html><head><title>t</title><meta charset=utf-8><body>", "<head><title>t</title>", "<svg class='a>b' />",
                                    "<svg><path d=''/><text>t</text></svg>", "<head><title>t</title></head>"])
def test_text_after_an_open_head_or_a_closed_svg_stays(before):
    assert [b.text for b in blocks(f"{before}<p>It rained<svg/> all morning.</p><svg><text>t</text></svg>")] == ["It rained all morning."]


def test_text_after_an_open_svg_stays():
    page = "<svg><foreignObject><p>label</p></foreignObject></svg><p>It rained.</p><svg><path d=''><text>t</text><p>Then it stopped.</p>"
    assert [b.text for b in blocks(page)] == ["It rained.", "Then it stopped."]


@pytest.mark.parametrize("part", ["<a ", "<a", "<!", "<div>", "<div>a", "<div></p>", "<p class=\"", "<b \"><i\"", "<a '\">x", "<svg>", "</script "])
def test_time_for_broken_pages_grows_with_their_size(part):
    page = part * (1_000_000 // len(part))
    for end in ("", ">", "\">"):
        begin = time.monotonic()
        blocks(page + end)
        assert time.monotonic() - begin < 10


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    for operator in (similar_documents, remove_repeated_passages, remove_fuzzy_lines, judge_quality, pack_documents):
        assert operator(none).count() == 0, operator
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert extract_main_text(pages).count() == 0 and filter_urls(pages, [("allow", "org/")]).count() == 0
    assert read_archives(write_archives(pages, run_dir(spark, "none"))).count() == 0
    assert find_leaks(none, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert score_toxicity(none, spark.createDataFrame([], "doc_id long, toxic int"), F.lit(True), F.lit(False)).count() == 0


def test_a_phrase_quoted_by_many_lines_does_not_pair_them_all_up(spark, tmp_path):
    """Every second of 400 lines also has a near copy, which is found by what the lines hold besides the phrase."""
    rng, phrase = random.Random(11), [letters(f"q{i}") for i in range(8)]
    lines = []
    for k in range(400):
        line = [letters(f"v{k}x{i}") for i in range(30)]
        line[k % 20:k % 20] = phrase
        near = [letters(f"n{k}") if i == k % 38 else word for i, word in enumerate(line)]
        lines += [line, near] if k % 2 else [line]
    rng.shuffle(lines)
    table = spark.createDataFrame([(k, [crc32(w.encode()) % 2**26 for w in line]) for k, line in enumerate(lines)], "line long, words array<int>")
    shared = _buckets(table, 80, str(tmp_path))
    assert shared.agg(F.max("n")).first()[0] == 2
    assert line_groups(table, 80).count() == 200
