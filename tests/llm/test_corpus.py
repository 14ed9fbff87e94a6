"""Corpus operators on small made-up rows, compared with brute force, round trips and held-out labels."""

from __future__ import annotations

import base64
import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quizstar.llm import decontaminate, mixing, near_duplicates, quality, quotations, toxicity, warc
from quizstar.llm.byte_repeats import remove_repeated_bytes
from quizstar.llm.grammar import Grammar, compress
from quizstar.llm.queries import tokenizer
from quizstar.llm.recompression import remove_repeated_words
from quizstar.llm.token_files import read_token_files, write_token_files

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, kept string, words int"


def _docs(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en" if i % 2 else None, "x", 1) for i, t in enumerate(texts)], DOCS).repartition(3)


def _texts(seed, n, vocabulary=400):
    """Texts that borrow passages from earlier ones, with empty, null, blank and repetitive ones."""
    rng = random.Random(seed)
    texts = [None, "", " \n\t ", "one", "a " * 300, "é漢 " * 90]
    while len(texts) < n:
        words = [f"w{rng.randrange(vocabulary)}" for _ in range(rng.choice([4, 34, 35, 90, 200]))]
        lent = (rng.choice(texts) or "").split()
        at = rng.randrange(len(lent) + 1)
        texts.append(rng.choice([" ", "\n"]).join(words[:40] + lent[at:at + rng.randrange(90)] + words[40:]))
    return texts + texts[-2:]


def _without_repeats(parts, window):
    """Brute force: what is left of each sequence without windows that occur twice, and in how many runs the rest went."""
    seen = Counter(tuple(p[i:i + window]) for p in parts for i in range(len(p) - window + 1))
    kept = []
    for p in parts:
        gone = {k for i in range(len(p) - window + 1) if seen[tuple(p[i:i + window])] > 1 for k in range(i, i + window)}
        kept.append(([x for k, x in enumerate(p) if k not in gone], sum(k - 1 not in gone for k in gone)))
    return kept


@pytest.mark.parametrize("unit", ["words", "bytes"])
def test_repeats_match_brute_force(spark, unit):
    texts = [*_texts(1, 80), "x y " * 18 + "x", "xy" * 101 + "x"]
    if unit == "words":
        parts, remove = [WORD.findall(t or "") for t in texts], remove_repeated_words
        left = [(" ".join(k).encode(), len(k), runs) for k, runs in _without_repeats(parts, 35)]
    else:
        parts, remove = [(t or "").encode() for t in texts], remove_repeated_bytes
        left = [(bytes(k), len(k), runs) for k, runs in _without_repeats(parts, 200)]
    got = {r.doc_id: r for r in remove(_docs(spark, texts)).collect()}
    assert len(got) == len(texts) and any(r.n_removed for r in got.values())
    for i, (part, (rest, n_kept, runs)) in enumerate(zip(parts, left, strict=True)):
        expected = (len(part), len(part) - n_kept, runs, hashlib.sha256(rest).hexdigest())
        assert (got[i].n_tokens, got[i].n_removed, got[i].n_spans, got[i].kept_sha256) == expected


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_repeats_in_a_long_text_and_under_a_shared_id(spark, remove):
    passage = " ".join(f"passage{i}" for i in range(50))
    long = " ".join(f"word{i}" for i in range(300_000))
    rows = [(1, f"{long} {passage} {long[::-1]}"), (2, passage), (3, f"{passage} once more"), (3, "short"), (3, None), (None, passage)]
    got = remove(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    size = 50 if remove is remove_repeated_words else len(passage)
    found = sorted((r.doc_id or 0, r.n_tokens > size + 5, r.n_removed >= size, r.n_spans) for r in got if r.n_tokens >= size)
    assert found[0] == (0, False, False, 0) and [f[2:] for f in found[1:]] == [(True, 1)] * 3
    assert len(got) == len(rows) and sum(r.n_tokens == 0 for r in got) == 1


def test_near_duplicates_match_brute_force(spark):
    rng, texts = random.Random(2), [None, "", "one two", "ONE two", "one  two", "three"]
    for _ in range(12):
        base = [f"w{rng.randrange(900)}" for _ in range(120)]
        for _ in range(5):
            copy = base[:]
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(120)] = "edit"
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = WORD.findall((t or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set())
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j in range(i):
                if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                    component[i] = component[j] = min(component[i], component[j])
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(_docs(spark, texts), 85).collect()}
    assert [got[i].component_id for i in range(len(texts))] == component
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_quality_signals_and_guarantee(spark):
    texts = _texts(3, 40, 20) + ["same line\nsame line\n# $ x\n \n" * 3]
    rows = {r.doc_id: r for r in quality.quality_report(_docs(spark, texts), spark.createDataFrame([], "doc_id long, quality int")).collect()}
    for i, t in enumerate(texts):
        words = WORD.findall(t or "")
        seen = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {k for p, x in enumerate(zip(words, words[1:], words[2:], strict=False)) if seen[x] > 1 for k in (p, p + 1, p + 2)}
        lines = [x for x in (t or "").split("\n") if WORD.search(x)]
        expected = (len(words), sum(map(len, words)), sum((t or "").count(s) for s in quality.SYMBOLS), len(lines) - len(set(lines)), len(repeated))
        assert tuple(rows[i])[1:6] == expected
        assert rows[i].kept == (not rows[i].base_failed)
    tail = spark.range(1).select(quality.binomial_tail(F.lit(2), F.lit(200), 0.03)).first()[0]
    assert tail == pytest.approx(sum(m * 0.03**k * 0.97 ** (200 - k) for k, m in enumerate((1, 200, 19900))))


def test_cutoffs_match_brute_force(spark):
    """Each labelled document is one trial, however often it is repeated."""
    rng, rows, labels = random.Random(8), [], []
    for i in range(1800):
        stratum, good = ("en", "de", None)[min(i % 8, 2)], rng.random() < 0.8
        symbols, repeats, lines = (int(rng.betavariate(1, 60 if good else 3) * top) for top in (500, 49, 5))
        rows.append((i, stratum, 100, 500, symbols, lines, repeats))
        labels.append((i, int(good)))
    expected = {}
    for stratum in ("en", "de", None):
        cutoffs = [100] * 3
        for signal in range(3):
            levels = [(math.ceil(min((r[4] / 500, r[6] / 100, 20 * r[5] / 100)[signal], 1.0) * 100), labels[r[0]][1]) for r in rows if r[1] == stratum]
            n, options = sum(good for _, good in levels), []
            for cutoff in range(101):
                lost, caught = (sum(x > cutoff and good == g for x, good in levels) for g in (1, 0))
                if lost < n * 0.01 and sum(math.comb(n, k) * 0.01**k * 0.99 ** (n - k) for k in range(lost + 1)) <= 0.05 / 9:
                    options.append((caught - 10 * lost, cutoff))
            cutoffs[signal] = max(options, default=(0, 100))[1]
        expected[stratum] = cutoffs
    assert expected[None][0] < 100 and expected["en"] == [100] * 3
    measured = spark.createDataFrame(
        rows + rows[:500] * 3, "doc_id long, stratum string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long")
    fitted = quality.fit_cutoffs(measured, spark.createDataFrame(labels, "doc_id long, quality int")).collect()
    assert {s: [100] * 3 for s in expected} | {r.stratum: r.cutoffs for r in fitted} == expected


def test_token_files_round_trip(spark):
    texts = [*_texts(4, 40), "a  b　  c", "x<|endoftext|>y's", "  lead", "tail \n"]
    library = Tokenizer.from_file(tokenizer())
    rows, start = {r.doc_id: r for r in read_token_files(write_token_files(_docs(spark, texts), tokenizer(), 2)).collect()}, 0
    for i, t in enumerate(texts):
        ids = np.array([*library.encode(t or "", add_special_tokens=False).ids, 2], "<u4")
        assert (rows[i].start, rows[i].n_tokens, rows[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_grammar_expands_any_slice():
    ids = np.array([5, 6, 7, 5, 6, 7, 7, 2] * 400 + [2] + [9] * 99 + [2], dtype=np.uint32)
    ends = np.array([3200, 3201, 3301])
    grammar = Grammar.parse(compress([1, None, 3], ends, ids))
    assert len(grammar.symbols) < len(ids) / 4
    assert [grammar.document(i).tolist() for i in range(3)] == [x.tolist() for x in np.split(ids, ends[:-1])]
    assert grammar.slice(0, 1001, 1013).tolist() == ids[1001:1013].tolist()


def test_archives_keep_payloads_and_name_copies(spark):
    pages = [(1, "http://a", "same"), (2, None, "same"), (3, "http://b\r\nc", None), (4, "http://d", ""), (5, "http://e", "é" * 70000)]
    index = warc.write_bundles(spark.createDataFrame(pages, "page_id long, url string, html string"))
    rows = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in warc.read_bundles(index).collect()}
    assert rows == {1: (4, "revisit", 2), 2: (4, "response", None), 3: (0, "revisit", 4), 4: (0, "response", None), 5: (140000, "response", None)}
    digests = {r.page_id: r.payload_digest for r in warc.read_bundles(index).collect()}
    assert digests == {p: base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode() for p, _, html in pages}
    found = warc.fetch_payloads(index, spark.createDataFrame([(5,), (2,)], "page_id long")).collect()
    assert {r.page_id: bytes(r.payload) for r in found} == {5: ("é" * 70000).encode(), 2: b"same"}


def test_pages_that_share_an_id_keep_their_payloads(spark):
    pages = [(1, None, "A"), (2, None, "A"), (1, None, "BB"), (None, None, "A")]
    rows = warc.read_bundles(warc.write_bundles(spark.createDataFrame(pages, "page_id long, url string, html string"))).collect()
    found = {(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in rows}
    assert found == {(1, 1, "revisit", 2), (2, 1, "response", None), (1, 2, "response", None), (None, 1, "response", None)}


def test_passages_are_found_through_edits_and_clean_texts_left_alone(spark):
    rng = random.Random(5)
    passage, other = (" ".join(f"{rng.randrange(10**6)}" for _ in range(25)) for _ in range(2))
    edited = passage[:50] + "#" + passage[51:120] + passage[121:]
    texts = [None, "", other, f"before {passage} after", f"x {edited}", passage.upper()]
    benchmark = spark.createDataFrame([(7, passage), (8, None), (9, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.leaks(_docs(spark, texts), benchmark).collect()} == {(3, 7), (4, 7), (5, 7)}
    assert sorted(r.doc_id for r in decontaminate.without_leaks(_docs(spark, texts), benchmark).collect()) == [0, 1, 2]


def test_severity_orders_grades_on_held_out_rows(spark):
    """Made-up insults of three strengths."""
    rng, texts, grades = random.Random(6), [None, ""], [0, 0]
    for _ in range(600):
        grade = rng.randrange(4)
        texts.append(" ".join([f"w{rng.randrange(50)}" for _ in range(30)] + [["", "silly", "awful", "vile"][grade]]))
        grades.append(grade)
    labels = spark.createDataFrame([(i, g) for i, g in enumerate(grades) if i < 400], "doc_id long, grade int")
    rows = toxicity.grade_documents(_docs(spark, texts), labels, F.col("grade")).collect()
    assert all(abs(r.severity - grades[r.doc_id]) < 0.75 for r in rows if r.doc_id >= 400)


def test_toxic_documents_are_found_on_held_out_rows(spark, sf001):
    """Some toxic documents hold no telling word, so not all can be found."""
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    held = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    graded = toxicity.grade_documents(docs, labels.where(~held), F.col("toxic"))
    rows = graded.join(labels.where(held).withColumnRenamed("toxic", "label"), "doc_id").collect()
    toxic = [r.toxic for r in rows if r.label == 1]
    assert sum(toxic) >= 0.5 * len(toxic) > 0
    assert sum(r.toxic for r in rows if r.label == 0) <= 0.01 * len(rows)


def test_rates_meet_targets(spark):
    members = spark.createDataFrame([(10 * (i % 7), [0.9 - 0.08 * (i % 11), 0.1 + 0.08 * (i % 11)]) for i in range(500)], "n_tokens long, p array<double>")
    rated = members.withColumn("rate", mixing._rate(mixing.fit_rates(members, [0.3, 0.7])))
    first, second, least = rated.agg(*(F.sum(F.col("rate") * F.col("n_tokens") * F.col("p")[d]) for d in (0, 1)), F.min("rate")).first()
    assert first / (first + second) == pytest.approx(0.3, abs=1e-4) and least >= 0


def _rude_and_polite(spark):
    """Made-up polite and rude texts for the test, with labels: 0 polite, 1 rude."""
    rng = random.Random(9)
    words = [[f"w{i}" for i in range(40)], [f"w{i}" for i in range(40)] + ["rude"] * 20]
    rows = [(i, " ".join(rng.choices(words[i % 2], k=60)), i % 2) for i in range(600)]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_shares_are_upper_limits(spark):
    labelled = _rude_and_polite(spark)
    docs, labels = labelled.drop("toxic").withColumn("found", F.create_map(F.lit("a"), F.lit(1))), labelled.drop("text")
    few_rude = docs.where("doc_id % 2 = 0 or doc_id < 10")
    kept = mixing.thin_out(few_rude, labels, F.col("toxic"), [0.9, 0.1], whole=0, surplus=1.05)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.select("doc_id").collect()) == sorted(r.doc_id for r in few_rude.select("doc_id").collect())
    left = [r.doc_id for r in mixing.thin_out(docs, labels, F.col("toxic"), [0.9, 0.1], whole=0, surplus=1.05).select("doc_id").collect()]
    assert len(set(left)) == len(left) and sum(i % 2 == 0 for i in left) == 300 and 15 <= sum(i % 2 for i in left) <= 60


def test_blank_texts_have_no_tokens_and_missed_targets_are_reported(spark):
    labelled = _rude_and_polite(spark)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, " \n\t "), (4, "\nTwo words"), (5, "one, two")], "doc_id long, text string")
    with pytest.warns(UserWarning, match="shares"):
        rates = mixing.mix_rates(odd, labelled.drop("text"), F.col("toxic"), [0.01, 0.99]).collect()
    assert {r.doc_id: r.n_tokens for r in rates} == {1: 0, 2: 0, 3: 0, 4: 2, 5: 3}


def test_conversations_follow_nested_quotes(spark):
    """Made-up mails; two threads begin alike."""
    mails = [(1, "Hello"), (2, "> hello \n\nYes?"), (3, "Hello"), (4, "> > Hello\n> Yes?\nNo."), (5, None), (6, "> nobody said this\nok"), (7, ">> Yes?\n> No.\nWhy?")]
    rows = quotations.conversations(spark.createDataFrame(mails, "message_id long, text string")).collect()
    assert {r.message_id: (r.conversation_id, r.depth, r.text) for r in rows} == {
        1: (1, 0, "Hello"), 2: (1, 1, "Yes?"), 3: (3, 0, "Hello"), 4: (1, 2, "No."), 5: (5, 0, ""), 6: (6, 0, "ok"), 7: (1, 3, "Why?")}


def test_replies_follow_the_latest_message_that_says_the_same(spark):
    """Made-up mails; many threads begin alike, and each is answered before the next begins."""
    mails = [(10 * i + k, text) for i in range(300) for k, text in enumerate(["Hello", "> Hello\nHow are you?", "Hello\n"])]
    rows = quotations.link_replies(spark.createDataFrame(mails, "message_id long, text string")).collect()
    assert {r.message_id: r.parent_id for r in rows} == {m: m - 1 if m % 10 == 1 else None for m, _ in mails}


def test_replies_may_quote_parts(spark):
    """Made-up mails: a trimmed reply, one that answers line by line, and one whose greeting is more recent elsewhere."""
    mails = [(1, "Hi all,\n\nThe bus leaves\nat nine.\n\nWho drives?\nWho pays?"), (2, "Hi all,\n\nLunch?"), (3, "> The bus leaves at nine.\nFine."),
             (4, "> Who drives?\nI do.\n> Who pays?\nYou."), (5, "> Hi all,\n> Who drives?\n> Who pays?\nNot me."), (6, "> Who sings?\nNobody.")]
    rows = quotations.link_replies(spark.createDataFrame(mails, "message_id long, text string")).collect()
    assert {r.message_id: r.parent_id for r in rows} == {1: None, 2: None, 3: 1, 4: 1, 5: 1, 6: None}
