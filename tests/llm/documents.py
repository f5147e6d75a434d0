"""Made-up documents for the corpus operators, odd rows included."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, source string"


def prose(rng: random.Random, words: int) -> str:
    """Invented words, some in capitals or beyond ASCII, with white space of every kind."""
    syllables = ["ka", "mi", "to", "ré", "SU", "no", "vel", "日", "ix", "or"]
    out = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)]
    return "".join(word + rng.choice([" ", " ", " ", "  ", "\t", "\n", ". ", ", "]) for word in out)


def corpus(seed: int = 5, n: int = 60) -> list[tuple]:
    """Documents with copies, near copies, shared passages and lines, and empty or null texts."""
    rng = random.Random(seed)
    passage, line = prose(rng, 45), "Read our terms of use before you copy anything from this site  "
    texts = [prose(rng, rng.randint(1, 150)) for _ in range(n)]
    texts[3:9] = [texts[2]] * 6
    for i in range(10, 16):
        words = texts[9].split(" ")
        words[rng.randrange(len(words))] = "changed"
        texts[i] = " ".join(words)
    texts[16:24] = [f"{texts[i]}\n{line.upper() if i % 2 else line}\n{passage}" for i in range(16, 24)]
    texts[24] = passage + "\n" + passage
    texts[25:29] = [None, "", " \n\t\n", "word"]
    return [(i, text, f"host{i % 3}") for i, text in enumerate(texts)]


def frame(spark, rows: list[tuple], schema: str = SCHEMA):
    return spark.createDataFrame(rows, schema).repartition(3)


def spaced(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
