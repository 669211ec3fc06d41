"""The text operators against plain versions of their rules, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from carbonbook.llm import bpe, decontaminate, line_frequency, main_text, near_copies, passages, suffix_runs, token_files
from . import brute_force as plain

SCHEMA = "doc_id long, text string, source string, score int, ids string"  # the last two clash with result names


def made_up_texts() -> dict[int, str | None]:
    """Invented texts: copies, near copies, shared passages, null, empty, blank, signs and one long word."""
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("abcdeéßñ") for _ in range(draw.randint(1, 7)))
    sentence = lambda: " ".join(word() for _ in range(draw.randint(5, 12))).capitalize() + "."
    text = lambda n: " ".join(sentence() for _ in range(n))
    texts: dict[int, str | None] = {i: text(draw.randint(1, 25)) for i in range(40)}
    shared = text(8)
    for i in range(40, 50):
        texts[i] = f"{text(4)} {shared} {text(3)}"
    for i in range(50, 60):
        words = texts[i - 20].split(" ")
        words[len(words) // 2] = "changed"
        texts[i] = " ".join(words)
    texts |= {60: texts[3], 61: texts[3], 62: None, 63: "", 64: " \n\t ", 65: "one two", 66: "one two", 67: "ab " * 400,
              68: "x" * 20_000, 69: "a|b <c> $5 & #6\na|b <c> $5 & #6\n", 70: "\x00\x1c tab\tend 😀 don't <|endoftext|> x", 71: "\x00" * 150}
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, v, f"host{k % 3}" if k % 7 else None, 1, "x") for k, v in texts.items()], SCHEMA).repartition(5)


def test_encoding_equals_the_library_and_decodes(docs, texts):
    definition = bpe.tokenizer_definition()
    library = Tokenizer.from_str(definition)
    for row in bpe.decode_ids(bpe.encode_texts(docs, definition), definition).collect():
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode(text, add_special_tokens=False).ids
        assert row.text == text


def test_counts_of_the_quality_rules(docs, texts):
    rows = {r.doc_id: r for r in line_frequency.quality_rules(docs).collect()}
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        assert plain.base_counts(text) == {k: rows[doc_id][k] for k in plain.base_counts(text)}


def test_lines_that_a_host_repeats_deplete_a_document(spark):
    line = " ".join(f"invented{k}" for k in range(25))
    rows = [(i, f"{line}\n{i} a b", "h") for i in range(6)] + [(9, f"{line}\nx", "other")]
    result = {r.doc_id: r.kept for r in line_frequency.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string"), most_texts=5).collect()}
    assert result == {**dict.fromkeys(range(6), False), 9: True}


def test_lines_that_a_host_repeats_are_cut_from_the_texts(spark):
    # Sites' menus, made up for the test; letter case and white space differ, but not beyond ASCII.
    menus = ["Home  ÉTÉ about", "home été ABOUT", "HOME ÉTÉ\tAbout "]
    rows = [(k, f"{menus[k % 3]}\n\nown{k} text\nlast{k}\n{menus[k % 3]}", "h") for k in range(12)] + [(20, None, "h"), (21, menus[0], "other")]
    result = {r.doc_id: r.text for r in line_frequency.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    mended = {k: f"\nown{k} text\nlast{k}" if k % 3 != 1 else rows[k][1] for k in range(12)}
    assert result == {**mended, 20: None, 21: menus[0]}


@pytest.mark.parametrize("size", [50, 500])
def test_the_verdict_on_a_line_does_not_depend_on_the_number_of_texts(spark, size):
    common, rare = made_up_words("common", 25), made_up_words("rare", 25)
    line = lambda k: common if k % 5 == 0 else rare if k % 100 == 1 else made_up_words(f"own{k}x", 25)
    rows = [(k, f"{line(k)}\n{k} a b", "h") for k in range(size)]
    result = line_frequency.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id for r in result if not r.kept} == set(range(0, size, 5))


def test_the_quality_rules_do_not_shuffle_texts(spark, docs):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # As if the documents were a large table.
    try:
        plan = line_frequency.quality_rules(docs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_benchmark_words(spark, docs, texts):
    items = [(1, " ".join(texts[41].split()[30:60]).upper()), (2, "One, two"), (3, None), (4, ""), (5, texts[5])]
    found = decontaminate.hit_counts(decontaminate.find_passages(docs, spark.createDataFrame(items, "item_id long, text string")))
    for row in found.collect():
        assert (row.n_words, row.n_hit, row["items"]) == plain.benchmark_hits(texts[row.doc_id], items)


def test_near_copies(docs, texts):
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_copies.near_copy_classes(docs).collect()}
    assert found == plain.similar_classes(texts)


def test_large_groups_are_compared_in_blocks(docs, texts, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 1)
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_copies.near_copy_classes(docs).collect()}
    assert found == plain.similar_classes(texts)


def test_repeated_bytes(docs, texts):
    for row in suffix_runs.remove_repeated_bytes(docs).collect():
        want = plain.without_repeated_bytes(texts)[row.doc_id]
        assert (row.n_bytes, row.n_removed, row.n_spans, hashlib.sha256(row.kept).hexdigest()) == want


def test_shared_passages_stay_in_the_first_document_only(docs, texts):
    rows = {r.doc_id: r for r in passages.remove_repeats(docs).collect()}
    assert rows[40].text == texts[40] and rows[62].text is None
    assert all(len(rows[i].text) < len(texts[i]) and rows[i].removed for i in range(41, 50))
    assert all(rows[i].text == texts[i] for i in range(30))


def made_up_words(name: str, n: int) -> str:
    return " ".join(f"{name}{k}" for k in range(n))


def test_passages_without_a_whole_sentence_are_found(spark):
    shared = made_up_words("shared", 60)
    rows = [(k, f"{made_up_words(f'before{k}x', 30)} {shared} {made_up_words(f'after{k}x', 30)}") for k in range(3)]
    found = {r.doc_id: r for r in passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[0].text == rows[0][1]
    for k in (1, 2):
        (run,) = found[k].removed
        gone = rows[k][1][run.start:run.end]
        assert gone in shared and len(gone.split()) >= 30


def test_repeated_short_lines_are_found_and_new_ones_stay(spark):
    lines = lambda name: "\n".join(f"{name}{k} {name}{k}b {name}{k}c" for k in range(30))
    long = [made_up_words(name, 25) + "." for name in ("first", "second")]
    rows = [(0, lines("menu")), (1, lines("menu")), (2, "\n".join(long)), (3, f"{long[0]}\n{lines('new')}\n{long[1]}")]
    found = {r.doc_id: r.text for r in passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[0] == rows[0][1] and found[1] == "" and found[2] == rows[2][1]
    assert found[3].strip() == lines("new")


def test_token_files_round_trip(docs, texts):
    definition = bpe.tokenizer_definition(name="word_bpe_49k.json")
    library = Tokenizer.from_str(definition)
    files = token_files.write_token_files(docs, definition, 2)
    start = 0
    for row in sorted(token_files.read_token_files(files).collect()):
        want = [*library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (row.start, np.frombuffer(row.tokens, "<u4").tolist()) == (start, want)
        start += len(want)
    assert [r.doc_id for r in token_files.read_token_files(files, wanted=[7, 62]).orderBy("doc_id").collect()] == [7, 62]


def test_main_text_of_made_up_pages(spark):
    page = ("<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><a href='/'>home</a></nav>"
            "<article><h1>Tea &amp; co</h1><p>A <b>b</b>old\n start<p>next &lt;one&gt;<aside>ad</aside><div class='comments'>me too</div></article><footer>f</footer>")
    rows = spark.createDataFrame([(1, "http://a.example/x", page), (2, None, None), (3, "http://a.example/y", "")], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in main_text.main_texts(rows).collect()} == {1: "Tea & co A bold start next <one>", 2: "", 3: ""}


def test_copied_pages_and_recurring_subheadings_keep_their_text(spark):
    copied = "<body><div><p>One invented story.</p><p>Its end.</p></div></body>"
    article = "<body><article><h1>Story {0}</h1><h2>Background</h2><p>Text {0}.</p><div>Print this</div></article></body>"
    rows = [(k, f"http://copies.example/{k}", copied) for k in range(12)]
    rows += [(k, f"http://stories.example/{k}", article.format(k)) for k in range(12, 24)]
    found = {r.page_id: r.text for r in main_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {**dict.fromkeys(range(12), "One invented story. Its end."),
                     **{k: f"Story {k} Background Text {k}." for k in range(12, 24)}}


def test_names_of_a_whole_page_do_not_empty_it(spark):
    pages = ["<body class='single has-sidebar'><article class='post social-policy'><header class='entry-header'><h1>Title</h1>"
             "<div>5 May</div></header><p>Text.</p><div class='post-comments'>Me too</div></article><div class='site-footer'>f</div></body>",
             "<body class='nav'><main class='menu'><div id='social-policy'>Invented policy.</div></main><div>Rest</div></body>"]
    rows = spark.createDataFrame([(k, f"http://names.example/{k}", page) for k, page in enumerate(pages)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in main_text.main_texts(rows).collect()} == {0: "Title Text.", 1: "Invented policy."}


def test_the_style_tree_finds_menus_without_telling_names(spark):
    page = "<body><div>Home News Help</div><div>Invented story {0} and its end.</div><p>Thanks for reading.</p></body>"
    rows = spark.createDataFrame([(k, f"http://plain.example/{k}", page.format(k)) for k in range(15)], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in main_text.main_texts(rows).collect()}
    assert all(text.startswith(f"Invented story {k} and its end.") for k, text in found.items())


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert near_copies.near_copy_classes(none).count() == suffix_runs.remove_repeated_bytes(none).count() == 0
    assert line_frequency.quality_rules(none).count() == passages.remove_repeats(none).count() == 0


def test_toxicity_and_quality_on_held_out_labels(spark, sf01):
    from carbonbook.llm import jobs
    labels = spark.read.parquet(os.path.join(sf01, "labels.parquet"))
    for job, label, least in ((jobs.toxicity_scores, "toxic", 0.9), (jobs.quality_scores, "quality", 0.9)):
        rows = job(spark, sf01).where("held_out").join(labels, "doc_id").select("predicted", label).collect()
        assert sum(r[0] == r[1] for r in rows) >= least * len(rows)
