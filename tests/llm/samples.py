"""Small made-up texts for the operators' tests."""

import random

WORDS = "the of river stone light under old green water north hill and to a in house road bridge Über naïve 日本".split()


def prose(seed: int, words: int) -> str:
    """Random words with punctuation and line breaks."""
    r = random.Random(seed)
    return "".join(r.choice(WORDS) + r.choice([" ", " ", " ", ", ", ".\n", "  "]) for _ in range(words)).strip()


def odd_texts() -> list:
    """Null, empty, blank, one-word, very long and repeated texts."""
    return [None, "", " \n\t ", "word", "Word", "two words", "x" * 5000, prose(1, 30_000), prose(2, 40), prose(2, 40)]


def documents(spark, texts, ids=None):
    rows = [(k if ids is None else ids[k], t, "en", f"s{k % 3}", 0) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
