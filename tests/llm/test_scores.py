"""Scoring and matching operators against brute force or known cases."""

import math
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedworks.llm import word_contexts as wc
from feedworks.llm.contamination import benchmark_matches, remove_contaminated
from feedworks.llm.html_text import visible_text
from feedworks.llm.language_model import score_texts
from feedworks.llm.licenses import scan_licenses
from feedworks.llm.packing import best_bounds, pack
from feedworks.llm.quality import assess
from feedworks.llm.toxicity import Grammar, clause_features, drop_toxic, transduce

from .documents import SCHEMA, corpus, frame, spaced


def test_benchmark_matches_cover_every_window(spark):
    rows = corpus()
    texts = {i: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
             for i, t, _ in rows}
    items = [(1, " ".join(texts[30][3:25])), (2, " ".join(texts[31][:4])), (3, ""), (4, None), (5, "zz yy xx")]
    windows = {}
    for item, text in items:
        words = (text or "").split()
        for i in range(max(len(words) - 12, 1) if words else 0):
            windows.setdefault(tuple(words[i:i + 13]), set()).add(item)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (1 << 20, 5):  # one block, then one per item
        got = {r.doc_id: r for r in benchmark_matches(frame(spark, rows), benchmark, block_words=block).collect()}
        for i, words in texts.items():
            hit, found = set(), set()
            for window, own in windows.items():
                for k in range(len(words) - len(window) + 1):
                    if tuple(words[k:k + len(window)]) == window:
                        hit.update(range(k, k + len(window)))
                        found |= own
            assert (got[i].n_words, got[i].n_hit, got[i].items) == (len(words), len(hit), sorted(found))
    assert got[30].longest == 22 and got[30].longest_at == 3
    assert {30} <= set(texts) - {r.doc_id for r in remove_contaminated(frame(spark, rows), benchmark).collect()}


def test_token_counts_and_scores(spark):
    rows = corpus()
    tokens = {i: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in spaced(t)] + [""] for i, t, _ in rows}
    counts = Counter(w for i, own in tokens.items() if i % 4 for w in own)
    total, distinct = sum(counts.values()), len(counts)
    for r in score_texts(frame(spark, rows), "doc_id % 4 != 0", head_words=20).collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own))
        assert r.score < 0 and math.isfinite(r.score)


def test_word_order_and_held_out_texts(spark):
    """Sentences of a made-up grammar: an adjective, a noun, a verb, by turns in two vocabularies."""
    rng = np.random.default_rng(3)
    words = [[["".join(rng.choice(list(letters), 5)) for _ in range(40)] for letters in kinds]
             for kinds in (("abcde", "fghij", "klmno"), ("pqrst", "uvwxy", "zéèàç"))]

    def sentences(i):
        return [words[i % 2][k % 3][int(rng.integers(40))] for k in range(120)]

    texts = [sentences(i) for i in range(400)]
    shuffled = [list(rng.permutation(t)) for t in texts[:40]]
    rows = [(i, " ".join(t), "host") for i, t in enumerate(texts)] + [(1000 + i, " ".join(t), "host") for i, t in enumerate(shuffled)]
    scores = {r.doc_id: r for r in score_texts(frame(spark, rows), "doc_id BETWEEN 40 AND 399").collect()}
    for i in range(40):
        assert scores[i].base_score == pytest.approx(scores[1000 + i].base_score)
        assert scores[i].score > 0.9 * scores[1000 + i].score and scores[i].score > 0.8 * scores[i].base_score


def test_class_probabilities_sum_to_one():
    rng = np.random.default_rng(1)
    classes = rng.integers(0, wc.CLASSES, 5000)
    seen = wc.Tokens(classes, rng.integers(0, 99, 5000).astype(np.uint64), np.zeros(5000, int), np.arange(5000))
    nodes = wc.tree(wc.count(seen))
    fit = wc.Fit(nodes)
    fit.learn(seen)
    model, total = wc.Mixed.of(nodes, fit.weights, fit.hits / fit.trials), 0
    for last in range(wc.CLASSES):
        total += np.exp(model.score(wc.Tokens(np.append(classes[:20], last), seen.hashes[:21], seen.text[:21], seen.place[:21]))[-1])
    assert total == pytest.approx(1, abs=1e-4)


def test_an_empty_table_has_no_scores(spark):
    assert score_texts(frame(spark, []), "true").collect() == []


def test_license_phrases_and_notices(spark):
    texts = ["x Apache\n-License, y MIT license", "smit license", "Licensed under CC BY-NC 4.0.", None,
             "redistribution and use in source and binary forms, with or without modification, are permitted!"]
    got = {r.doc_id: r for r in scan_licenses(frame(spark, [(i, t, "") for i, t in enumerate(texts)])).collect()}
    assert (got[0].n_base, got[0].first_word, got[0].last_word, got[0].base_labels) == (2, 1, 4, ["apache", "mit"])
    assert (got[1].n_base, got[1].labels, got[1].score) == (0, [], 0.0)
    assert (got[2].base_labels, got[2].labels) == (["cc-by"], ["cc-by", "cc-by-nc"])
    assert got[3].n_words == 0 and got[3].first_word is None
    assert got[4].labels == ["bsd"] and got[4].score == 1.0


def test_wrapped_license_notices(spark):
    notices = {
        "bsd": "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that",
        "mit": "Copyright 2020. Permission is hereby granted, free of charge, to any\nperson obtaining a copy of this software"
               " and associated documentation\nfiles, to deal in it without restriction",
    }
    rows = [(i, f"Some code\n\n{text}\nand more", "") for i, text in enumerate(notices.values())]
    got = {r.doc_id: r.labels for r in scan_licenses(frame(spark, rows)).collect()}
    assert got == {i: [label] for i, label in enumerate(notices)}


def test_quality_counts_and_boilerplate(spark):
    boiler = " ".join(["same"] + [f"b{i}" for i in range(30)])
    rows = [(i, f"{boiler}\n{' '.join(f'w{i}x{k}' for k in range(25 * (i % 2)))}", "h") for i in range(8)]
    rows += [(90, "# $ab\nab ab\nab ab", None), (91, None, None)]
    got = {r.doc_id: r for r in assess(frame(spark, rows), host_limit=5).collect()}
    assert [got[i].kept for i in range(8)] == [False, True] * 4 and got[0].n_left == 0
    assert got[1].text == " ".join(f"w1x{k}" for k in range(25)) and got[1].n_left == 25
    assert got[90].text == "# $ab\nab ab\nab ab" and got[91].text is None
    assert (got[90].n_words, got[90].word_chars, got[90].n_symbols, got[90].n_dup_lines) == (6, 12, 2, 1)
    assert got[91].base_failed and not got[91].kept


def test_packing_bounds_are_optimal_and_every_token_is_packed(spark):
    assert best_bounds(np.array([1, 2, 9, 10]), np.array([5, 5, 1, 9]), 2) == [2, 10]
    rows = corpus()
    packed = pack(frame(spark, rows), max_tokens=50, n_buckets=4, batch_tokens=200).collect()
    total = Counter()
    for r in packed:
        total[r.doc_id] += r.n_tokens
        assert r.n_tokens <= r.padded_to <= 50 and r.first_token == 50 * r.piece
    assert total == {i: len(spaced(t)) + 1 for i, t, _ in rows}
    sizes = Counter((r.batch, r.padded_to) for r in packed)
    assert all(n * padded <= 200 for (_, padded), n in sizes.items())
    assert pack(spark.createDataFrame([], SCHEMA)).count() == 0


def test_batches_alone_rebuild_every_text(spark):
    texts = ["", None, " ", "a b  c\n", " d e f g", "h i j k l m\t", "é \x85 ü\x00 n", "x " * 50_000, "same", "same"]
    docs = frame(spark, [(i // 2 * 2 if text == "same" else i, text, None) for i, text in enumerate(texts)])
    packed = pack(docs.withColumn("batch", F.lit(1)).repartition(3), max_tokens=3, n_buckets=2, batch_tokens=9).collect()
    pieces, totals = {}, [len(spaced(text)) + 1 for text in texts]
    for r in packed:
        pieces.setdefault(r.doc_id, {}).setdefault(r.piece, []).append(r.text)
        assert len(spaced(r.text)) == r.n_tokens - (r.first_token + r.n_tokens == totals[r.doc_id])
    assert pieces.pop(8) == {0: ["same", "same"]}
    assert {i: "".join(text for k in sorted(p) for text in p[k]) for i, p in pieces.items()} == {
        i: text or "" for i, text in enumerate(texts[:8])}
    batches = [r.batch for r in packed]
    assert sum(a != b for a, b in zip(batches, batches[1:])) + 1 == len(set(batches))


def test_clauses_tell_insults_from_denials_and_reports():
    assert transduce(["target", "insult"]) == ["target", "aimed insult"]
    assert transduce(["target", "negation", "insult"]) == ["target", "negation", "negated"]
    assert transduce(["target", "report", "target", "insult"])[-1] == "reported"
    automaton = Grammar({"idiot*": ("insult", 3.0)}).automaton()
    assert clause_features("a fine day", automaton) == [0.0] * 7
    assert clause_features("Fine. You idiots", automaton)[2] > 0 == clause_features("antiidiot", automaton)[2]


def test_toxic_documents_are_learned_from_labels(spark):
    # Made-up labelled chat: "grubbel" plays the insult.
    rows = [(i, f"day {i} " + ("you are such a grubbel" if i % 3 == 0 else "was calm and bright"), "a") for i in range(120)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(90)], "doc_id long, toxic int")
    kept = {r.doc_id for r in drop_toxic(frame(spark, [*rows, (500, None, "a")]), labels).collect()}
    assert kept == {i for i in range(120) if i % 3} | {500}
    assert drop_toxic(frame(spark, rows), labels.limit(0)).count() == 120


def test_page_text_keeps_layout():
    page = ("<title>no</title><p>One<p>two &amp; three<ul><li>a<li>b</ul><table><tr><th>Name<th>N<tr><td>long name<td>5"
            "</table><div hidden>no</div><div class='a hidden b'>yes<script>'<p>no</p>'</script>")
    assert visible_text(page) == "One\n\ntwo & three\n\n- a\n- b\n\nName      | N\nlong name | 5\n\nyes"
    assert [visible_text(x) for x in (None, "", "<", "a < b", "<td>x", "<a title=\"x>y</a>")][:5] == ["", "", "<", "a < b", "x"]


def test_only_hidden_elements_are_left_out_and_spans_keep_columns():
    page = ("<p title='how display:none works'>seen<p aria-hidden=true>icon<p style='display: none'>no<p HIDDEN>no"
            "<p data-x='a hidden b'>yes<table><tr><th colspan=2>wide<th>c<tr><td>aaaa<td>b<td>dd</table>")
    assert visible_text(page) == "seen\n\nicon\n\nyes\n\nwide     | c\naaaa | b | dd"
    assert visible_text("a<!-- b > c") == "a" and visible_text("a > b <! c") == "a > b"


def test_badly_nested_pages_take_time_in_proportion():
    for page in ("<b>" * 150_000 + "</i>" * 150_000 + "end", "<ul>" + "<div>" * 50_000 + "<li>x" * 50_000, "<a " * 300_000,
                 "<table>" + "<td colspan=1000>x" * 50_000):
        begun = time.process_time()
        assert visible_text(page)
        assert time.process_time() - begun < 20


def test_long_texts_of_insults_take_time_in_proportion():
    automaton = Grammar({"grubbel": ("insult", 1.0)}).automaton()  # a made-up insult
    begun = time.process_time()
    assert clause_features("you grubbel, " * 80_000, automaton)[2] > clause_features("you grubbel", automaton)[2]
    assert clause_features("you " + "calm " * 500 + "grubbel", automaton)[2] > 0
    assert time.process_time() - begun < 20


def test_boilerplate_limit_follows_the_size_of_the_host(spark):
    rows = [(i, "\n".join([f"own words {i}"] + ["in half"] * (i % 2) + ["in a tenth"] * (i % 10 == 0)), "h") for i in range(300)]
    got = {r.doc_id: r.text for r in assess(frame(spark, rows), host_limit=10, host_share=0.2).collect()}
    assert got[1] == "own words 1" and got[10] == "own words 10\nin a tenth"


def test_text_outside_cells_and_in_drawings_is_kept():
    page = ("<table><caption>Prices</caption>new<tr>in euros<td>tea</td>each<td>2</table>"
            "<p>Sum <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>no</annotation></math>"
            "<svg><defs/><title/><desc>no</desc><text>Jan</text><text>Feb</text></svg>")
    assert visible_text(page) == "Prices\nnew\nin euros\neach\ntea | 2\n\nSum x=2\nJan\nFeb"
