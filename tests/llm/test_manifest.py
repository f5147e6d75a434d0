"""The Merkle manifest against trees built by hand from made-up documents."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from feedworks.llm.manifest import dataset_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string, root string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][i:i + 16]) for i in range(0, len(out[-1]), 16)])
    return out


def expected(rows):
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf(*row[:5]), leaf(*row[:4], row[5])))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [levels([r[2] for r in sorted(sources[s])]) for s in names]
    top = levels([t[-1][0] for t in trees])
    for number, (name, tree) in enumerate(zip(names, trees)):
        for i, (known, doc_id, own, node) in enumerate(sorted(sources[name])):
            proof = ""
            for part, at in ((tree, i), (top, number)):
                for level in part[:-1]:
                    run, place = level[at // 16 * 16:at // 16 * 16 + 16], at % 16
                    before, after = "".join(run[:place]), "".join(run[place + 1:])
                    proof, node, at = proof + before + after, digest(before, node, after), at // 16
            yield str(doc_id if known else None), own, tree[-1][0], top[-1][0], node, proof


def found(df):
    rows = dataset_manifest(df, received="received").collect()
    return sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.folded_root, r.proof) for r in rows)


def test_proofs_lead_to_the_root_unless_the_text_changed(spark):
    rng = random.Random(3)
    rows = []
    for i in range(6000):  # one source spans two superblocks
        text = rng.choice(["Abc É", "x", None, "", "long " * 50])
        rows.append((None if i % 997 == 0 else i, rng.choice([None, "", "é", "b", *"a" * 16]), "en" if i % 3 else None, i,
                     text, text if i % 7 else "changed", "another root"))
    rows += [rows[5]] * 3
    got = found(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert got == sorted(expected(rows))
    assert 0 < sum(r[4] != r[3] for r in got) < 1000


def test_a_lone_document_is_its_own_root(spark):
    row = (1, None, None, None, None, None, None)
    assert found(spark.createDataFrame([row], SCHEMA)) == [("1", *[leaf(*row[:5])] * 4, "")]


def test_an_empty_table_has_an_empty_manifest(spark):
    assert dataset_manifest(spark.createDataFrame([], SCHEMA).withColumn("at", F.lit(1))).collect() == []
