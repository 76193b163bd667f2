"""Small made-up documents for the tests, odd ones among them."""

import random

SCHEMA = "doc_id long, text string, score string, component_id string, n long"


def sentence(rng, words=8):
    return " ".join("".join(rng.choices("aeioubdfgklmnrst", k=rng.randint(2, 8))) for _ in range(words)).capitalize() + "."


def odd_documents(spark):
    """Null and empty texts, a null id, a repeated row, a long text, and columns whose names operators use themselves."""
    rng = random.Random(3)
    long = "\n".join(sentence(rng, 30) for _ in range(400))
    texts = [None, "", "  \n ", "One two.", sentence(rng, 40), long, "x" * 3000, "Ünï \U0001f389 cödé " + sentence(rng, 20)]
    rows = [(i, t, "s", "c", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, texts[4], None, None, None), (None, None, None, None, None)], SCHEMA)
