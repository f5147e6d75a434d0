"""Toxicity by a weighted finite-state pattern grammar over clauses.

An automaton over characters finds insult and threat stems in a text. Each clause that holds one
is read as a string of word classes by a cascade of transducers: reported speech, negation, then
target, each rewriting classes for the next, so that "you are an idiot", "he is no idiot" and
"he was called an idiot" count apart. A document is scored from the weights of its matched
clauses by kind. Stem weights and the kinds' share are learned from labelled documents.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.llm.common import column, fields, free_name, map_texts, table

SAMPLE_DOCS = 20_000
MOST_STEMS = 2_000
LEAST_DOCS = 6
LEAST_WEIGHT = 3.0

# Word classes with their starting vocabulary; a trailing * marks a stem.
INSULTS = "idiot* moron* stupid* loser* pathetic scum trash worthless disgusting".split()
THREATS = "kill* hurt* destroy* punish* attack* strangle* shoot*".split()
CLASSES = {
    "target": "you your yours he him his she her they them their du ihr er sie tu vous il elle ils usted ellos ella".split(),
    "negation": "not no never isn't aren't wasn't don't nicht kein keine nie ne pas jamais nunca ninguno".split(),
    "report": "said says called wrote quoted claimed reported sagte nannte dit appelle dijo llama".split(),
}
_CLASS_OF = {word: kind for kind, words in CLASSES.items() for word in words}
_WORD = re.compile(r"[^\W_]+(?:'[^\W_]+)?")
_CLAUSE_END = re.compile(r"[.!?;:,\n]")

# Transducers: (state, class) -> (state, class written). Classes not named pass unchanged and keep
# the state. A report or negation changes the insults and threats after it in the clause.
REPORTED = {("start", "report"): ("said", "report"), ("said", "insult"): ("said", "reported"),
            ("said", "threat"): ("said", "reported")}
NEGATED = {("start", "negation"): ("not", "negation"), ("not", "insult"): ("start", "negated"),
           ("not", "threat"): ("start", "negated")}
AIMED = {("start", "target"): ("aimed", "target"), ("aimed", "insult"): ("aimed", "aimed insult"),
         ("aimed", "threat"): ("aimed", "aimed threat")}
CASCADE = (REPORTED, NEGATED, AIMED)
KINDS = ["insult", "threat", "aimed insult", "aimed threat", "reported", "negated"]


@dataclass
class Grammar:
    """Stem weights, and the logistic weights of clause kinds once fitted."""

    stems: dict[str, tuple[str, float]]
    coefficients: list[float] = field(default_factory=lambda: [-3.0, 2.0, 0.7, 2.5, 2.5, 0.2, 0.1, 0.5])

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for stem, (kind, weight) in self.stems.items():
            found.add_word(stem.rstrip("*"), (len(stem.rstrip("*")), stem.endswith("*"), kind, weight))
        found.make_automaton()
        return found


def transduce(classes: list[str], cascade=CASCADE) -> list[str]:
    """Run a clause's word classes through every transducer in turn."""
    for arcs in cascade:
        state, written = "start", []
        for kind in classes:
            state, kind = arcs.get((state, kind), (state, kind))
            written.append(kind)
        classes = written
    return classes


def clause_features(text: str, automaton: ahocorasick.Automaton) -> list[float]:
    """Total stem weight per clause kind, the share of text in matched clauses, and their number.

    Totals grow with the logarithm, so a long text needs more matches than chance would give it."""
    text = text.lower()
    clauses: dict[tuple[int, int], dict[int, tuple[str, float]]] = {}
    marks: list[int] = []
    if len(automaton):
        for last, (size, open_end, kind, weight) in automaton.iter(text):
            begin = last + 1 - size
            if (begin and text[begin - 1].isalnum()) or (not open_end and text[last + 1:last + 2].isalnum()):
                continue
            # A clause lies between two marks; they are only looked up once a text has a match.
            marks = marks or [-1, *(m.start() for m in _CLAUSE_END.finditer(text)), len(text)]
            after = bisect_left(marks, begin)
            bounds = marks[after - 1] + 1, marks[after]
            clauses.setdefault(bounds, {})[begin] = (kind, weight)
    totals = dict.fromkeys(KINDS, 0.0)
    for (begin, end), stems in clauses.items():
        words = [stems.get(m.start()) or (_CLASS_OF.get(m[0], "other"), 0.0) for m in _WORD.finditer(text, begin, end)]
        for kind, (_, weight) in zip(transduce([kind for kind, _ in words]), words):
            if kind in totals:
                totals[kind] += weight
    return [*(math.log1p(totals[kind]) for kind in KINDS), math.log1p(1000 * len(clauses) / (len(text) + 200))]


def _texts(batch: pa.RecordBatch) -> list[str]:
    return column(batch, "text").fill_null("").to_pylist()


def _stems(text: str) -> set[str]:
    """Whole words, and word beginnings of 4 to 7 characters marked with *."""
    words = {m[0] for m in _WORD.finditer(text.lower())}
    return {w for w in words if len(w) > 2} | {f"{w[:n]}*" for w in words for n in range(4, min(len(w), 7) + 1)}


def learn_stems(labelled: DataFrame, n_toxic: int, n_clean: int) -> dict[str, tuple[str, float]]:
    """Stems found in toxic documents far more often than in others, with their log ratio."""
    def count(batch: pa.RecordBatch) -> dict:
        toxic, clean = Counter(), Counter()
        for text, label in zip(_texts(batch), column(batch, "toxic").to_pylist()):
            (toxic if label else clean).update(_stems(text))
        return {"stem": list(toxic), "toxic": list(toxic.values()), "clean": [clean[s] for s in toxic]} if toxic else {
            "stem": pa.array([], pa.string()), "toxic": pa.array([], pa.int64()), "clean": pa.array([], pa.int64())}

    def clean_only(batch: pa.RecordBatch) -> dict:
        clean = Counter()
        for text, label in zip(_texts(batch), column(batch, "toxic").to_pylist()):
            if not label:
                clean.update(_stems(text))
        return {"stem": pa.array(list(clean), pa.string()), "clean": pa.array(list(clean.values()), pa.int64())}

    toxic = map_texts(labelled.where("toxic = 1"), fields(labelled, stem="string", toxic="long", clean="long"), count)
    often = toxic.groupBy("stem").agg(F.sum("toxic").alias("toxic")).where(
        F.col("toxic") >= max(LEAST_DOCS, n_toxic // 100))
    clean = map_texts(labelled.where("toxic = 0"), fields(labelled, stem="string", clean="long"), clean_only)
    weight = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.coalesce("clean", F.lit(0)) + 0.5) / (n_clean + 1))
    best = often.join(clean.groupBy("stem").agg(F.sum("clean").alias("clean")), "stem", "left").select(
        "stem", weight.alias("weight")).where(F.col("weight") >= LEAST_WEIGHT)
    chosen: dict[str, float] = {}
    rows = best.orderBy(F.desc("weight"), "stem").limit(MOST_STEMS).collect()
    for stem, value in sorted(((r["stem"], r["weight"]) for r in rows), key=lambda x: (len(x[0]), x[0])):
        if not any(stem[:n] + "*" in chosen for n in range(4, 8)):
            chosen[stem] = value
    return {stem: ("threat" if stem in THREATS else "insult", value) for stem, value in chosen.items()}


def fit_logistic(features: np.ndarray, labels: np.ndarray, steps: int = 30) -> list[float]:
    """Ridge logistic regression by Newton's method; the first weight is the intercept."""
    x = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(x.shape[1])
    penalty = np.diag([1e-3] + [0.1] * features.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - labels) + penalty @ weights
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, slope)
    return weights.tolist()


def learn_grammar(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Grammar:
    """Fit stems and clause weights on at most ``sample_docs`` labelled documents, taken by the
    hash of their id. With no toxic or no clean ones, the starting vocabulary serves alone."""
    grammar = Grammar({s: ("insult", 3.0) for s in INSULTS} | {s: ("threat", 1.0) for s in THREATS})
    chosen = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic").orderBy(
        F.xxhash64("doc_id"), "toxic").limit(sample_docs)
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["text"]).persist()
    try:
        sizes = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
        if len(sizes) < 2:
            return grammar
        grammar.stems.update(learn_stems(labelled, sizes[1], sizes[0]))
        measured = features(labelled, grammar, "toxic").toArrow().to_pandas()
    finally:
        labelled.unpersist()
    grammar.coefficients = fit_logistic(np.stack(measured["features"]), measured["toxic"].to_numpy())
    return grammar


def features(docs: DataFrame, grammar: Grammar, *keep: str) -> DataFrame:
    """The kept columns of every document with its clause features."""
    def measure(batch: pa.RecordBatch) -> dict:
        automaton = grammar.automaton()
        return {c: column(batch, c) for c in keep} | {
            "features": pa.array([clause_features(t, automaton) for t in _texts(batch)], pa.list_(pa.float64()))}

    return map_texts(docs, fields(docs, *keep, features="array<double>"), measure)


def score(docs: DataFrame, grammar: Grammar, name: str = "score") -> DataFrame:
    """``docs`` with the probability that each text is toxic; null texts score as empty ones."""
    keep = [c for c in docs.columns if c != name]
    weights = np.array(grammar.coefficients)

    def rate(batch: pa.RecordBatch) -> dict:
        automaton = grammar.automaton()
        values = np.array([clause_features(t, automaton) for t in _texts(batch)])
        return {c: column(batch, c) for c in keep} | {
            name: 1 / (1 + np.exp(-np.clip(weights[0] + values @ weights[1:], -30, 30)))}

    return map_texts(docs, fields(docs, *keep, **{name: "double"}), rate)


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of the documents whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the texts scored at ``threshold`` or more; all columns stay."""
    grammar = learn_grammar(docs, labels.where(~held_out()))
    name = free_name(docs, "toxicity")
    return score(docs, grammar, name).where(F.col(name) < threshold).drop(name)


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    grammar = learn_grammar(docs, table(spark, folder, "labels").where(~held_out()))
    return score(docs, grammar).select("doc_id", held_out().alias("held_out"), "score",
                                       (F.col("score") >= 0.5).cast("int").alias("predicted"))
