"""Dedup operators against brute force over made-up documents."""

import re

import numpy as np

from feedworks.llm.near_duplicates import keep_one_per_class, near_duplicates
from feedworks.llm.repeated_lines import drop_repeated_lines
from feedworks.llm.substrings import drop_repeated_windows
from feedworks.llm.words import SPACED, hash_words

from .documents import SCHEMA, corpus, frame, spaced


def test_repeated_lines_stay_in_the_last_document_only(spark):
    rows = corpus()
    holders: dict[str, set] = {}

    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    for doc_id, text, _ in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders.setdefault(key(line), set()).add(doc_id)
    got = {r.doc_id: r for r in drop_repeated_lines(frame(spark, rows)).collect()}
    dropped = 0
    for doc_id, text, source in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < 5 or max(holders[key(x)]) == doc_id]
        dropped += len(lines) - len(kept)
        assert (got[doc_id].text, got[doc_id].n_dropped, got[doc_id].source) == (
            "\n".join(kept), len(lines) - len(kept), source)
    assert dropped > 10


def test_repeated_windows_stay_where_they_start_first(spark):
    rows, seen, removed = corpus(), set(), 0
    got = {r.doc_id: r for r in drop_repeated_windows(frame(spark, rows)).collect()}
    for doc_id, text, _ in rows:
        words, gone = spaced(text), set()
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        removed += len(gone)
        assert got[doc_id].text == " ".join(w for i, w in enumerate(words) if i not in gone)
        assert got[doc_id].n_removed == len(gone)
    assert removed > 100


def test_near_duplicates_match_all_pairs(spark):
    rows = corpus()
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))}
            for i, text, _ in rows if (w := [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in spaced(text)])}
    links = {i: {j for j in sets if j != i and i in sets and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
             for i, _, _ in rows}
    roots = {i: i for i in links}
    for _ in rows:
        roots = {i: min([roots[i], *(roots[j] for j in links[i])]) for i in links}
    for block in (1024, 2):  # whole groups, then groups in many parts
        got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(frame(spark, rows), block_classes=block).collect()}
        assert got == {i: (roots[i], len(links[i])) for i in links}
    kept = keep_one_per_class(frame(spark, rows))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(roots.values()))


def test_rows_without_id_and_repeated_rows(spark):
    text = " ".join(f"w{i}" for i in range(50))
    odd = [(None, text, "a"), (7, text, "a"), (7, text, "a"), (8, text, None)]
    got = sorted(tuple(r)[2:] for r in drop_repeated_windows(frame(spark, odd)).where("doc_id is not null").collect())
    assert got == [(50, 0), (50, 0), (50, 50)]
    assert drop_repeated_lines(frame(spark, odd * 3)).count() == 12
    assert {(r.class_id, r.n_links) for r in near_duplicates(frame(spark, odd)).collect()} == {(7, 3)}


def test_empty_tables_and_clashing_columns(spark):
    none = spark.createDataFrame([], SCHEMA)
    for step in (drop_repeated_windows, drop_repeated_lines, near_duplicates):
        assert step(none).count() == 0
    clash = frame(spark, [(1, "a b", 4, 5)], "doc_id long, text string, hash long, dropped_lines long")
    assert [r.asDict() for r in drop_repeated_lines(clash).collect()] == [
        {"doc_id": 1, "text": "a b", "hash": 4, "dropped_lines": 5, "n_lines": 1, "n_dropped": 0}]
    assert keep_one_per_class(clash).columns == clash.columns


def test_one_row_per_class_whatever_the_ids(spark):
    first, second, third = (" ".join(f"{c}{i}" for i in range(60)) for c in "xyz")
    near = second + " more"
    rows = [(1, first, "a"), (1, first, "b"), (None, first, "c"), (None, third, "d"), (None, third + " more", "e"),
            (2, second, "f"), (3, near, "g"), (3, "a text that only this row has", "h"), (None, None, "i")]
    kept = sorted(r.text or "" for r in keep_one_per_class(frame(spark, rows)).collect())
    assert len(kept) == 5 and {"", first, second, "a text that only this row has"} < set(kept)


def test_long_words_stay_whole_in_long_texts(spark):
    passage = " ".join(f"p{i}" for i in range(30))
    text = "ab " * ((1 << 20) // 3 - 1000) + "x" * 5000 + " " + passage + " between " + passage + " end"
    for body in (text, "y" * (5 << 19) + " " + text, "z" * (1 << 20)):
        data = np.frombuffer(body.encode(), dtype=np.uint8)
        words = hash_words(data, np.array([0, len(data)]), SPACED)
        assert [body[a:b] for a, b in zip(words.starts, words.ends)] == body.split()
    long = hash_words(np.frombuffer(b"y" * (5 << 19) + b" " + b"y" * (5 << 19), dtype=np.uint8), np.array([0, (5 << 20) + 1]), SPACED)
    assert long.hashes[0] == long.hashes[1]
    seen, gone, words = set(), set(), text.split()
    for i in range(len(words) - 19):
        window = tuple(words[i:i + 20])
        gone.update(range(i, i + 20) if window in seen else ())
        seen.add(window)
    assert drop_repeated_windows(frame(spark, [(1, text, "a")])).first().text == " ".join(
        w for i, w in enumerate(words) if i not in gone)
