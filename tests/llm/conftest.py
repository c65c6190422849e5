import random

import pytest


@pytest.fixture(scope="session")
def words():
    """A function that invents texts: (number of words, seed) -> text."""

    def invent(n: int, seed: int) -> str:
        draw = random.Random(seed)
        return " ".join("".join(draw.choices("abcdeiknorstu", k=draw.randint(3, 9))) for _ in range(n))

    return invent


@pytest.fixture(scope="session")
def odd_docs(spark, words):
    """Invented documents with nulls, an empty and a very long text, repeated rows, and columns
    named like those that operators add."""
    long = words(60_000, 1)
    rows = [(1, None), (2, ""), (3, "word"), (4, words(300, 2)), (5, words(300, 2)), (6, long), (7, " \n\t "),
            (8, words(80, 3)), (8, words(80, 3)), (None, words(90, 4))]
    extra = ("id", "shard", "kept", "rate", "hit", "fingerprint", "data", "spans", "text_key", "rank")
    return spark.createDataFrame([(*row, *range(10)) for row in rows],
                                 "doc_id long, text string, " + ", ".join(f"{c} int" for c in extra))
