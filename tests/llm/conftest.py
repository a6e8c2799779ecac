import random

import pytest

from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_text


@pytest.fixture(scope="session")
def odd_rows():
    """Return synthetic edge cases: nulls in each column, blanks, duplicate texts and IDs, a long text."""
    rng = random.Random(1)
    shared_text = generate_text(rng, 70)
    long_text = generate_text(rng, 60_000)
    texts = [
        None,
        "",
        " \t\r\n",
        "One",
        "Two words",
        shared_text,
        shared_text,
        f"{generate_text(rng, 40)} {shared_text}\n{generate_text(rng, 30)}",
        "ÉCOLE école Straße İstanbul ΣΊΣΥΦΟΣ e\u0301 漢字 😀\u00a0x\u2003 y\x0bz\x0c\x1f\x85 \x00",
        "it's <|endoftext|> WE'LL pay  12,50 $ <|startoftext|><|endoftext|>x\n\n\n  end ",
        "echo " * 500,
        "a" * 3000,
        "a" * 100 + "é" * 100,
        "# a line\n\n# a line\n \n \n# a line\r\n" * 20,
        long_text,
        long_text[5000:9000],
    ]
    rows = [(10 * i - 20, text, "en", f"s{i % 3}") for i, text in enumerate(texts)]
    duplicate_row = (500, generate_text(rng, 80), None, None)
    rows += [
        duplicate_row,
        duplicate_row,
        (500, generate_text(rng, 90), "de", "s0"),
        (None, shared_text + " tail", "fr", "É"),
    ]
    return [(*row, None if row[1] is None else len(row[1])) for row in rows]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, DOCUMENTS_SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENTS_SCHEMA)


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")
