"""Documents made up for the tests, with every oddity the operators must bear."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, id long, length string, words int, count string, row string, fingerprint int, partners string"


def prose(seed: int, words: int) -> str:
    """Sentences of invented words, the same for the same seed."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(("ba", "ke", "li", "mo", "nu", "ra", "si", "to")) for _ in range(rng.randint(1, 4)))
    text = []
    while len(text) < words:
        sentence = [word() for _ in range(rng.randint(4, 12))]
        text += [sentence[0].capitalize(), *sentence[1:-1], sentence[-1] + "."]
    return " ".join(text[:words])


def documents(spark, texts, first_id=0):
    """A documents table with columns whose names operators might use themselves."""
    return spark.createDataFrame([(first_id + k, t, "en", 7, "x", 1, "y", "z", 3, "p") for k, t in enumerate(texts)], SCHEMA)


def odd_documents(spark):
    """Nulls everywhere, empty and very long texts, repeated rows and repeated texts."""
    long_text = prose(1, 60_000)
    rows = [
        (1, None, None, None, None, None, None, None, None, None),
        (2, "", "en", 1, "", 1, "", "", 1, ""),
        (3, " \n\t ", "en", 1, "", 1, "", "", 1, ""),
        (4, long_text, "en", 1, "", 1, "", "", 1, ""),
        (5, prose(2, 80), "en", 1, "", 1, "", "", 1, ""),
        (5, prose(2, 80), "en", 1, "", 1, "", "", 1, ""),
        (6, prose(2, 80), None, 1, "", 1, "", "", 1, ""),
        (7, "é́ 你好 \U0001f600 \x1c odd\x85white space", "en", 1, "", 1, "", "", 1, ""),
        (None, prose(3, 60), "en", 1, "", 1, "", "", 1, ""),
    ]
    return spark.createDataFrame(rows, SCHEMA)
