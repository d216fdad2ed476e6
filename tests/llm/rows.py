"""Small documents made up for the tests, with rows that jobs tend to trip over."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, content string, score int"
PASSAGE = " ".join(f"word{i}" for i in range(60))


def documents(spark, texts, ids=None):
    """Documents with extra columns whose names the jobs use themselves."""
    ids = ids or range(len(texts))
    return spark.createDataFrame(
        [(i, t, "en", "web", len(t or ""), "mine", 7) for i, t in zip(ids, texts)], SCHEMA)


ODD_TEXTS = [None, "", " ", "one", "a\tb \n\n c", "İstanbul　ΟΔΟΣ naïve 日本語", "x <|endoftext|> y",
             "it's 3.14, a,b.c *, x%.\nNew line", PASSAGE, PASSAGE, f"Before {PASSAGE} after.",
             "long " * 5000]
ODD_IDS = [3, 4, 5, None, 6, 7, 8, 9, 10, 11, 12, 13]
