"""Corpus operators on small invented tables with odd rows, against plain loops, exact
round trips and held-out texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import decontaminate, personal_data
from tidemark.llm.decontaminate import find_leaks
from tidemark.llm.jaccard_join import jaccard_components
from tidemark.llm.language_id import identify_languages, learn_profiles
from tidemark.llm.licenses import find_licenses
from tidemark.llm.mixing import mix_sources
from tidemark.llm.personal_data import KINDS, find_personal_data, mask_personal_data, mask_text, text_spans, trained_weights
from tidemark.llm.quality_rules import host_rates, judge
from tidemark.llm.suffix_dedup import repeated_passages
from tidemark.llm.transcripts import format_turns, learn_model
from tidemark.llm.warc import read_archives, write_archives
from tidemark.session import output_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n long"
RNG = random.Random(4)
VOCABULARY = ["".join(RNG.choice("abcdefgh") for _ in range(5)) for _ in range(900)]


def prose(size):
    """Random words, made up for the tests."""
    return [RNG.choice(VOCABULARY) for _ in range(size)]


def table(spark, texts, **columns):
    """Documents with a further column whose name the operators use inside."""
    rows = [(k, t, None, columns.get("source", [None] * len(texts))[k], None if t is None else len(t), 1) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_near_copies_match_a_comparison_of_all_pairs(spark):
    base = prose(80)
    texts = [" ".join(base)] * 3 + [" ".join(base[:k] + ["zz"] + base[k + 1:]) for k in (0, 5, 40, 79)]
    texts += [" ".join(base[:20] + prose(60)), " ".join(prose(3000)), "One two", "one TWO", "", None, " \n"]
    sets = [set(zip(*(w[k:] for k in range(3)))) if len(w := (t or "").lower().split()) > 2 else {tuple(w)} - {()} for t in texts]
    part = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 90 * len(x | y):
                    part[a] = min(part[a], part[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_components(table(spark, texts), 3, 90).collect()}
    assert got == {k: (len(s), part[k]) for k, s in enumerate(sets)}
    assert jaccard_components(table(spark, []), 3, 90).count() == 0


def test_repeated_passages(spark):
    passage = prose(60)
    texts = [" ".join(prose(30) + passage + prose(9)), " ".join(passage + prose(40)), " ".join(prose(200)), None, ""]
    got = {r.doc_id: (r.first_word, r.end_word) for r in repeated_passages(table(spark, texts)).collect()}
    assert got == {0: (30, 90), 1: (0, 60)}
    assert repeated_passages(table(spark, [])).count() == 0


@pytest.fixture
def partitions(spark):
    """Sets the number of shuffle partitions, which then stays as set."""
    names = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")
    before = {name: spark.conf.get(name) for name in names}

    def hold(count):
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        spark.conf.set("spark.sql.shuffle.partitions", count)

    yield hold
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("count", [8, 200, 797])
def test_repeated_passages_do_not_depend_on_partitions(spark, partitions, count):
    """Pairs of texts that share 50 words, and texts whose two halves are in two others but
    which hold no passage of that length."""
    partitions(count)
    pairs = [(" ".join(prose(9) + p), " ".join(p + prose(20))) for p in (prose(50) for _ in range(400))]
    halves = [(prose(45), prose(45)) for _ in range(50)]
    apart = [t for x, y in halves for t in (" ".join(x + y), " ".join(x + prose(5)), " ".join(prose(5) + y))]
    found = {r.doc_id for r in repeated_passages(table(spark, [t for pair in pairs for t in pair] + apart)).collect()}
    assert found == set(range(800))


def test_edited_benchmark_items_are_found(spark):
    item = prose(40)
    edited = [w if k % 9 else "changed" for k, w in enumerate(item)]
    texts = [" ".join(prose(50) + item), " ".join(edited + prose(70)), " ".join(prose(300)), None, ""]
    items = spark.createDataFrame([(7, " ".join(item).upper()), (8, None), (9, "one two")], "item_id long, text string")
    got = {r.doc_id: r for r in find_leaks(table(spark, texts), items).collect()}
    assert set(got) == {0, 1} and got[0].score == 1.0 and 0.5 < got[1].score < 1
    assert (got[0].first_word, got[0].end_word) == (50, 90)


def test_phrases_that_all_items_begin_with_align_nothing(spark):
    """Six common words in every text and item, beside one edited copy."""
    phrase, own = prose(6), [prose(24) for _ in range(20)]
    items = spark.createDataFrame([(k, " ".join(phrase + x)) for k, x in enumerate(own)], "item_id long, text string")
    texts = [" ".join(prose(20) + phrase + prose(30)) for _ in range(50)] + [" ".join(prose(9) + phrase + [w if k % 7 else "changed" for k, w in enumerate(own[3])])]
    seeds = decontaminate._seeds(items).groupBy("seed").count()
    assert seeds.agg(F.max("count")).first()[0] == 1
    assert [(r.doc_id, r.item_id) for r in find_leaks(table(spark, texts), items).collect()] == [(50, 3)]


def test_edited_and_partial_copies_are_found_beside_whole_ones(spark):
    item = prose(40)
    edited = [w if k % 7 else "changed" for k, w in enumerate(item)]
    items = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    for other in (edited, item[:20]):
        texts = [" ".join(prose(50) + item), " ".join(other + prose(70)), " ".join(prose(300))]
        assert {r.doc_id for r in find_leaks(table(spark, texts), items).collect()} == {0, 1}


def test_personal_data(spark):
    # Addresses and numbers made up for the test.
    texts = ["Write to jo.doe@mail.example.org, or call +1 (200) 555-0100.", "host 10.20.30.40 card 4111 1111 1111 1111", "tel (200) 555-0100 today", "order 1234567890123456, 300.1.1.1, 2020-01-02", None, ""]
    rows = find_personal_data(table(spark, texts)).orderBy("doc_id").collect()
    found = [[(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.spans] for r in rows]
    assert found[:2] == [[("email", "jo.doe@mail.example.org"), ("phone", "+1 (200) 555-0100")], [("ip", "10.20.30.40"), ("card", "4111 1111 1111 1111")]]
    assert found[2:] == [[("phone", "(200) 555-0100")], [], [], []] and rows[2].strict == []
    masked = [r.text for r in mask_personal_data(table(spark, texts)).orderBy("doc_id").collect()]
    assert masked[0] == "Write to [email], or call [phone]." and masked[3:] == texts[3:]


def test_mix_meets_targets_within_caps(spark):
    sources = [("a", "b", None)[k % 7 % 3] for k in range(400)]
    docs = table(spark, [" ".join(prose(1 + k % 50)) for k in range(400)] + [None], source=sources + ["c"])
    weight = F.when(F.col("rank") == 0, 1.0).otherwise(5.0)
    rows = mix_sources(docs, weight).collect()
    assert len(rows) == 401 and all(r.taken <= 2 * r["size"] for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert own[0].target <= 2 * own[0].source_size and sum(r.taken for r in own) == pytest.approx(own[0].target, abs=50)
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(docs, weight).collect()))


@pytest.mark.parametrize("texts", [3, 10, 60, 300])
def test_small_sources_come_near_their_targets(spark, texts):
    """Twelve sources of a few texts each, of very different lengths: to 5% as near as any
    choice of texts to repeat."""
    rng = random.Random(texts)
    sizes = [rng.choice((1, 5, 20, 90, 400)) + k % 7 for k in range(12 * texts)]
    docs = table(spark, [" ".join(["w"] * n) for n in sizes], source=[f"s{k % 12}" for k in range(len(sizes))])
    rows = mix_sources(docs, F.element_at(F.array(F.lit(3.0), F.lit(1.0), F.lit(2.0)), (F.col("rank") % 3 + 1).cast("int"))).collect()
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(sizes))
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        target, whole = own[0].target, int(own[0].target // own[0].source_size)
        assert all(r.repeats in (whole, whole + 1) and r.repeats <= 2 for r in own)
        sums = {whole * own[0].source_size}
        for r in own if texts <= 10 else ():
            sums |= {x + r["size"] for x in sums}
        best = min(abs(x - target) for x in sums) if texts <= 10 else 0
        assert abs(sum(r.taken for r in own) - target) <= best + 0.05 * target


def test_archives_hold_repeated_rows_and_pages_without_a_number(spark):
    pages = spark.createDataFrame([(1, "u", "same"), (1, "u", "same"), (2, "v", "same"), (None, "w", "same"), (None, "w", None), (3, "x", "other")], "page_id long, url string, html string")
    path = output_dir(spark, "repeated-archives")
    write_archives(pages, path)
    got = sorted((str(r.page_id), r.record_type, r.refers_to, r.payload_bytes) for r in read_archives(spark, path).collect())
    assert got == [("1", "revisit", 2, 4), ("1", "revisit", 2, 4), ("2", "response", None, 4), ("3", "response", None, 5), ("None", "response", None, 0), ("None", "response", None, 4)]


def test_quality_measures(spark):
    texts = ["a b c a b c\nx # $\nx # $\n\n", " ".join(prose(60)), " ".join(["say it again"] * 30), None, ""]
    got = {r.doc_id: r for r in judge(table(spark, texts)).collect()}
    assert tuple(got[0])[1:6] == (12, 12, 4, 1, 12)
    assert [got[k].kept for k in range(5)] == [False, True, False, False, False]
    assert got[2].n_repeat_words == 90 and got[3].n_words == 0


def _measures(text):
    """The measures of a text, counted one by one."""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    runs = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    often = Counter(runs)
    repeated = {at for k, run in enumerate(runs) if often[run] > 1 for at in range(k, k + 3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_quality_measures_match_plain_counts(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choice(["a", "b", "a b", "#", "<", " ", "\n", "\t", "\r", "\x0b", "\u00a0", "\u2028", "\U0001f600", "é"]) + rng.choice(["", " "]) for _ in range(rng.randrange(120)))
             for _ in range(300)]
    got = {r.doc_id: r for r in judge(table(spark, texts)).collect()}
    for k, text in enumerate(texts):
        assert tuple(got[k])[1:6] == _measures(text), repr(text)
        assert got[k].base_failed == (got[k].n_words < 50 or 100 * got[k].n_repeat_words > 50 * got[k].n_words)


def test_rates_of_tiny_hosts_are_drawn_to_the_mean(spark):
    """Hosts of one text each differ by chance only; large ones keep the rate they have."""
    rates = lambda rows: {r.host: r.bad for r in host_rates(spark.createDataFrame(rows, "host string, n long, bad long")).collect()}
    tiny = rates([(f"h{k}", 1, int(k % 10 == 0)) for k in range(500)])
    assert all(abs(rate - 0.1) < 0.01 for rate in tiny.values())
    mixed = rates([("good", 10_000, 100), ("bad", 10_000, 9_000), *((f"h{k}", 1, k % 2) for k in range(100))])
    assert abs(mixed["good"] - 0.01) < 0.01 and abs(mixed["bad"] - 0.9) < 0.01 and max(mixed[f"h{k}"] for k in range(100)) < 0.8
    assert rates([("none", 5, 0), ("nor here", 3, 0)]) == {"none": 0.0, "nor here": 0.0} and rates([("all", 4, 4)]) == {"all": 1.0}


def test_languages_of_unseen_texts(spark):
    make = lambda letters: " ".join("".join(RNG.choice(letters) for _ in range(5)) for _ in range(40))
    rows = [(k, make("aeilmnoç" if k % 2 else "bdkrstuw"), "xx" if k % 2 else "yy") for k in range(60)]
    docs = spark.createDataFrame([*rows, (60, None, "xx"), (61, "12 !", None)], "doc_id long, text string, lang string")
    found = identify_languages(docs, learn_profiles(docs.where("doc_id < 30"))).collect()
    assert all(r.lang_pred == ("xx" if r.doc_id % 2 else "yy") for r in found if r.doc_id < 60)
    assert {r.lang_pred for r in found if r.doc_id >= 60} == {"und"}
    assert identify_languages(docs, {}).where("lang_pred != 'und'").count() == 0


def test_copies_of_a_text_count_once_in_profiles(spark):
    one, other = " ".join(prose(30)), " ".join(prose(30))
    profiles = [learn_profiles(spark.createDataFrame([(t, "xx") for t in texts], "text string, lang string"), fit_rows=2)["xx"] for texts in ([one] * 5000 + [other], [one, other])]
    assert abs(profiles[0] - profiles[1]).max() < 1e-5


def test_language_stage_judges_by_length(spark, tmp_path):
    make = lambda letters, size: ["".join(RNG.choice(letters) for _ in range(5)) for _ in range(size)]
    texts = [(k, " ".join(make("bdkrstuw", 60)), "yy") for k in range(20)]
    texts += [(20, " ".join(make("bdkrstuw", 45) + make("aeilmnoc", 255)), None), (21, "Qvx.", None), (22, "12 !", None)]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(texts, "doc_id long, text string, lang string"), str(tmp_path))
    assert {r.doc_id for r in kept.collect()} == {*range(20), 21}


def test_licenses(spark):
    texts = ["Some words.\nReleased under the MIT License.\nMore.", "licensed under the apache license, version 2.0", "He is under a public license to drive", None, ""]
    assert {(r.doc_id, r.paragraph, r.license) for r in find_licenses(table(spark, texts)).collect()} == {(0, 1, "mit"), (1, 0, "apache")}


def test_licenses_in_headings_tags_and_full_texts(spark):
    stated = [
        ("mit", "The MIT License (MIT)"), ("mit", "## License: MIT"), ("mit", "// SPDX-License-Identifier: MIT"), ("bsd", "BSD 3-Clause License"), ("apache", "# SPDX-License-Identifier: Apache-2.0"),
        ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this"), ("mit", "software and associated documentation files, to deal in the Software without"),
        ("bsd", "Redistribution and use in source and binary forms, with or without modification, are"), ("gpl", "You may use the code under the GNU GPL v3."), ("cc", "All pictures are CC BY-SA 4.0 licensed."),
        (None, "SPDX-License-Identifier: Zlib"), (None, "Licensed under the Zlib License"), (None, "He studied at MIT and has a driving license"), (None, "The apache people have a hunting license"),
    ]
    found = {r.doc_id: r.license for r in find_licenses(table(spark, [text for _, text in stated])).collect()}
    assert found == {k: kind for k, (kind, _) in enumerate(stated) if kind}


def test_archives_round_trip(spark):
    pages = spark.createDataFrame([(k, f"http://x/{k}", ("é<p>" + " ".join(prose(50)), "same", "", None)[k % 4]) for k in range(40)], "page_id long, url string, html string")
    path = output_dir(spark, "test-archives")
    write_archives(pages, path)
    got = {r.page_id: r for r in read_archives(spark, path).collect()}
    for page in pages.collect():
        record = got[page.page_id]
        whole = got[record.refers_to] if record.record_type == "revisit" else record
        assert whole.payload.decode() == (page.html or "") and record.payload_bytes == len((page.html or "").encode())
    assert sum(r.record_type == "response" for r in got.values()) == 12


def test_transcripts(spark):
    # Chat turns made up for the test.
    chats = [[("user", "User: how long?\nsay it"), ("assistant", "Assistant: two days\nor three")] * 2, [("user", "Q: why?"), ("assistant", "A: because")]]
    rows = [(k, "\n".join(t for _, t in turns), turns) for k, turns in enumerate(chats * 10)]
    docs = spark.createDataFrame([*rows, (20, None, None), (21, " ", None)], "conv_id long, text string, turns array<struct<role:string,text:string>>")
    got = format_turns(docs, learn_model(docs)).collect()
    want = {(k, n): (role, re.sub(r"^\w+: ", "", text)) for k, _, turns in rows for n, (role, text) in enumerate(turns)}
    assert {(r.conv_id, r.turn): (r.role, r.text) for r in got} == want


#: Columns that the operators use inside, in an order unlike that of documents.
CLASHING = "n long, text string, size long, doc_id long, lang string, source string, host string, n_chars long, words string, component long, rank int"


def test_strict_patterns_match_plain_regular_expressions(spark):
    """Addresses and numbers made up for the test, in any order and run together."""
    parts = ["ann.b+c@mail-x.example.org", "@", "a@b", "10.0.0.1", "300.1.2.3", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111", "4111-1111-1111-1112", "+44 (20) 7946-0958", "+1 2", "0" * 5000 + ".1.1.1",
             " ", " ", ", ", "\n", "\u00e9", "\U0001f600", "x", "7"]
    texts = ["".join(RNG.choice(parts) for _ in range(RNG.randint(1, 9))) for _ in range(400)]

    def luhn(number):
        return sum(sum(divmod(2 * int(d), 10)) if k % 2 else int(d) for k, d in enumerate(reversed(number))) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(len(x.lstrip("0")) < 4 and int(x.lstrip("0") or 0) < 256 for x in m[0].split("."))),
             "card": (r"[0-9]([ -]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))), "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)}
    for r in find_personal_data(table(spark, texts)).collect():
        want = [(m.start(), kind, m.end()) for kind, (rule, fits) in rules.items() for m in re.finditer(rule, texts[r.doc_id]) if fits(m)]
        assert [(x.start, x.kind, x.end) for x in r.strict] == sorted(want, key=lambda x: (x[0], list(rules).index(x[1])))


def test_other_spellings_are_masked_whole():
    """Addresses and numbers made up for the test."""
    weights = trained_weights()
    for text, masked in (("write to jane (at) engineering (dot) example (dot) org soon", "write to [email] soon"), ("call 020 7946 0958 now", "call [phone] now"),
                         ("tel 555-0100 today", "tel [phone] today"), ("pages 120-1345 of it", "pages 120-1345 of it")):
        assert mask_text(text, text_spans(text, weights)[1]) == masked
    rng, right, wrong = random.Random(99), dict.fromkeys(range(len(KINDS)), 0.0), 0
    lines = [personal_data._made_up_line(rng) for _ in range(3000)]
    for text, truth in lines:
        found = personal_data.best_spans(text, weights)
        if truth:
            right[truth[1]] += (truth in found) / sum(t is not None and t[1] == truth[1] for _, t in lines)
        else:
            wrong += bool(found)
    assert min(right.values()) > 0.9 and wrong < 0.03 * sum(t is None for _, t in lines)


def odd_documents(spark, rows=True) -> DataFrame:
    """Repeated rows, missing ids, one id for two texts, and texts that are missing, blank,
    in one long word, or long."""
    long = " ".join(prose(20_000))
    texts = [(1, long), (1, long), (2, "x" * 300_000), (3, None), (None, "no id, twice"), (None, "no id, twice"), (4, "one text"), (4, "another text"),
             (5, "\x00\u2028 \U0001f600 \ufeff"), (6, " \n\t"), (7, "a\r\nb"), (None, None), (2**62, long + " more")]
    return spark.createDataFrame([(None, t, 5, k, None if (k or 0) % 2 else "xx", None if k == 4 else "s", None, None, "w", 0, 1) for k, t in texts if rows], CLASHING)


OPERATORS = {
    "passages": repeated_passages, "licenses": find_licenses, "personal data": find_personal_data, "masking": mask_personal_data,
    "mixing": lambda docs: mix_sources(docs, F.lit(1.0)), "quality": judge, "near-copies": jaccard_components,
    "leaks": lambda docs: find_leaks(docs, docs.withColumnRenamed("doc_id", "item_id")),
    "languages": lambda docs: identify_languages(docs, learn_profiles(docs)),
}
#: Operators that return a row for every row they are given.
ROW_BY_ROW = {"personal data", "masking", "mixing", "quality", "near-copies", "languages"}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables(spark, name):
    docs = odd_documents(spark)
    found = OPERATORS[name](docs).collect()
    if name in ROW_BY_ROW:
        assert len(found) == docs.count()
        assert sorted(str(r.doc_id) for r in found) == sorted(str(r.doc_id) for r in docs.select("doc_id").collect())
    assert OPERATORS[name](odd_documents(spark, rows=False)).collect() == []


@pytest.mark.parametrize("rows", [True, False])
def test_stages_take_odd_and_empty_tables(spark, tmp_path, rows):
    docs = odd_documents(spark, rows)
    spark.createDataFrame([(1, "some words that no text holds at all")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns[:len(docs.columns)] == docs.columns, name
        assert kept.count() <= docs.count(), name


def test_odd_transcripts_and_pages(spark):
    chats = spark.createDataFrame([(1, None, 0), (1, "User: hi", 0), (None, ":\n::\n", 0), (2, "x" * 100_000, 0)], "conv_id long, text string, turn int")
    model = learn_model(spark.createDataFrame([], "turns array<struct<role:string,text:string>>"))
    assert {r.conv_id for r in format_turns(chats, model).collect()} == {1, None, 2}
    assert format_turns(chats.limit(0), model).count() == 0
    pages = spark.createDataFrame([(1, None, "x" * 1_000_000, 0), (2, " a\r\nb", "\r\n\r\n", 0), (3, "", None, 0)], "page_id long, url string, html string, refers_to long")
    for table_, count in ((pages, 3), (pages.limit(0), 0)):
        path = output_dir(spark, "odd-archives")
        write_archives(table_, path)
        assert read_archives(spark, path).count() == count
