"""Small document tables with odd rows, built for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long, kept string, size string, start string"

WORDS = "river stone light over under market seven garden paper cloud train window simple music answer north".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def table(spark, rows):
    """Documents from (doc_id, text, source), with extra columns whose names clash with inner ones."""
    full = [(i, t, "en", s, len(t or ""), 0, "x", None, "y") for i, t, s in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(3)


def odd_rows(seed: int = 1) -> list[tuple]:
    """Ordinary texts, near and exact copies, repeated rows, nulls, blanks and a very long text."""
    rng = random.Random(seed)
    plain = [(i, "\n".join(sentence(rng, rng.randrange(5, 90)) for _ in range(rng.randrange(1, 5))), f"s{i % 3}") for i in range(40)]
    copies = [(100 + i, plain[i % 5][1].replace(" ", "  ", i), "s0") for i in range(15)]
    near = [(200 + i, plain[7][1] + f" extra{i}", "s1") for i in range(8)]
    odd = [
        (300, None, "s0"),
        (301, "", None),
        (302, " \t\n\x0b\x0c\r ", "s2"),
        (303, "   \x1c é 漢字 😀", None),
        (304, sentence(rng, 30_000), "s1"),
        (305, "x" * 40_000, "s1"),
        (305, "x" * 40_000, "s1"),
        (None, "no id here at all", "s2"),
        (None, None, None),
        (306, "one two", "S2"),
        (307, "a  b\n \n\nc \n d　 e", "s2"),
    ]
    return plain + copies + near + odd


@pytest.fixture(scope="session")
def odd_docs(spark):
    return table(spark, odd_rows()).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
