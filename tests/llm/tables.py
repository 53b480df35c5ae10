"""Small tables of documents made up for the tests, with odd rows."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, extra: dict | None = None):
    """A table with ids from 0; ``extra`` gives further columns the same value in all rows."""
    from pyspark.sql import functions as F

    rows = [(i, t, "en", "one", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).withColumns({k: F.lit(v) for k, v in (extra or {}).items()})


def odd_texts(seed: int = 1, count: int = 150) -> list[str | None]:
    """Missing, empty and very long texts, odd spaces and characters, repeated texts."""
    rng = random.Random(seed)
    mixed = ["".join(rng.choice("ab 's\n\t  <|>#eZΣ1́é!?😀\x85日") for _ in range(rng.randrange(60))) for _ in range(count)]
    words = [" ".join(rng.choice(["the", "of", "and", "house", "tree\n", "Über", "x1"]) for _ in range(rng.randrange(200))) for _ in range(count)]
    fixed = [None, "", " ", "\n\n", "  a\n\n b  ", "x <|endoftext|> y<|endoftext|>", "it's 'sabc ''s I'll", "long " * 60_000, "w" * 5_000, None, ""]
    return fixed + mixed + words + mixed[:20] + words[:20]
