"""Small tables made up for the tests, with the odd rows that every operator has to take."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id bigint, text string, lang string, id string, kept int, n int"

# Made-up texts: null, empty, blanks, control strings, accents, one long word, a repeated row and equal texts.
TEXTS = [
    (1, "The cat sat on the mat, and the dog sat by the door."),
    (2, None),
    (3, ""),
    (4, "  two   blanks\tand\n\nlines  "),
    (5, "it's <|endoftext|> inside </s>[INST] a text"),
    (6, "Ünïcödé ΟΔΟΣ İ 東京 　 x́ 😀😀 ²½"),
    (7, "x" * 3000 + " end"),
    (8, "THE CAT sat on the mat, and the dog sat by the door."),
    (8, "THE CAT sat on the mat, and the dog sat by the door."),
    (9, "a\x1fb \x1c c\x85d"),
    (10, " ".join(f"word{i % 700}" for i in range(9000))),
]


@pytest.fixture(scope="session")
def documents(spark):
    """The texts, with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, None, "x", 7, 0) for i, t in TEXTS], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
