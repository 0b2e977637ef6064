"""Small documents with odd rows: all invented for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, words string"


def prose(seed: int, n: int) -> str:
    """Invented words with sentence ends and line breaks."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["ba", "do", "ké", "lu", "mi", "tor", "san"]) for _ in range(rng.randint(1, 4)))
    return "".join(word() + rng.choice([" "] * 9 + [".\n"]) for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    base = prose(1, 120)
    passage = prose(2, 60)
    return {
        1: base, 2: base, 3: base.replace("ba", "baba", 1), 4: None, 5: "", 6: "   ", 7: "one", 8: "one two three",
        9: prose(3, 50) + passage + prose(4, 50), 10: passage + prose(5, 30), 11: "字" * 300, 12: prose(6, 5000),
        13: "a" * 5000, 14: "'s 1½² x\u0000y <|endoftext|>\t\t z", 15: prose(7, 80), 20: prose(7, 80) + "end",
    }


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts with extra columns whose names the operators might use themselves."""
    rows = [(i, t, None, [None, "a", "b"][i % 3], None, "extra", None) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
