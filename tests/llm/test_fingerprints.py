"""SimHash groups against all pairs of made-up documents."""

import random
import re

import numpy as np
import xxhash

from feedworks.llm.fingerprints import fingerprint_groups, shingle_hashes, similar_documents

from .documents import corpus, frame, spaced


def simhash(text):
    words = spaced(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [words[i:i + 3] for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(" ".join(s), 42) for s in shingles]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))


def smallest_linked(prints, names, distance=3):
    roots = list(range(len(prints)))

    def root(i):
        while roots[i] != i:
            i = roots[i]
        return i

    for i, one in enumerate(prints):
        for j in range(i):
            if (one ^ prints[j]).bit_count() <= distance:
                roots[root(i)] = root(j)
    groups = {}
    for i, name in enumerate(names):
        groups.setdefault(root(i), []).append(name)
    return [min((n for n in groups[root(i)] if n is not None), default=None) for i in range(len(names))]


def test_documents_match_all_pairs(spark):
    rows = corpus()
    rng = random.Random(1)
    for i in range(150):  # many near copies of one text
        words = [f"w{k}" for k in range(200)]
        words[rng.randrange(200)] = f"x{rng.randrange(20)}"
        rows.append((1000 + i, " ".join(words), "copies"))
    rows += [(None, "one more", "host"), (7, None, "host"), rows[2]]
    prints = [simhash(text) for _, text, _ in rows]
    expected = [(str(i), text, source, f"{p:016x}", c) for (i, text, source), p, c in
                zip(rows, prints, smallest_linked(prints, [r[0] for r in rows]))]
    docs = frame(spark, [(*r, "old") for r in rows], "doc_id long, text string, source string, component_id string")
    got = [(str(r.doc_id), r.text, r.source, r.fingerprint, r.component_id) for r in similar_documents(docs).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_groups_match_all_pairs_of_close_fingerprints(spark):
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(20)}
    for _ in range(6):  # chains that end 1 to 5 bits from where they branched off
        prints |= {p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))) for p in rng.sample(sorted(prints), 20)}
    signed = [p - (p >> 63 << 64) for p in sorted(prints)]
    got = fingerprint_groups(spark.createDataFrame([(p,) for p in signed], "print long")).collect()
    expected = smallest_linked([p % (1 << 64) for p in signed], signed)
    assert sorted((r.print, r.root) for r in got) == sorted(zip(signed, expected))
    assert 20 < len(set(expected)) < len(signed)


def test_texts_beyond_a_piece_keep_all_their_shingles():
    words = [f"word{i % 997}" for i in range(300_000)]
    text = " ".join(words[:150_000]) + " " * 50 + "x" * (3 << 20) + " " + " ".join(words[150_000:])
    split = text.split()
    expected = [xxhash.xxh64_intdigest(" ".join(split[i:i + 3]), 42) for i in range(len(split) - 2)]
    assert np.array_equal(np.concatenate(list(shingle_hashes(text.encode()))), np.array(expected, dtype=np.uint64))
    for text in ("a b" + " " * (3 << 20), " " * (3 << 20) + "a b", "a" + " " * (3 << 20) + "b"):
        assert np.concatenate(list(shingle_hashes(text.encode()))).tolist() == [xxhash.xxh64_intdigest("a b", 42)]


def test_an_empty_table_has_no_groups(spark):
    assert similar_documents(frame(spark, [])).collect() == []
