import os

import pytest

# Python workers of a local session find the library by this path.
ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, size string, value int"
WORDS = "river stone light paper garden window market winter summer engine silver harbour".split()


def prose(seed, n):
    """Made-up text for the tests."""
    return " ".join(WORDS[(seed * 31 + k * k * 7 + k * seed) % len(WORDS)] + str((seed + k) % 17) for k in range(n))


def odd_rows():
    """Null, empty, tiny and very long texts, repeated rows, ties, and columns with clashing names."""
    texts = [None, "", " \n\t ", "one", "Two words", "  double  spaces \n and\n\nlines  ", "é ü 漢字 <|endoftext|> x",
             "x" * 3_000, prose(1, 9_000), prose(2, 300), prose(2, 300), prose(2, 299) + " other", "don't stop's"]
    rows = [(k, text, "en", None if k % 4 == 0 else f"s{k % 3}", 0, "clash", "clash", 1) for k, text in enumerate(texts)]
    return rows + [(100 + k, prose(k + 5, 30 + k), None, "s1", None, None, None, None) for k in range(30)]


@pytest.fixture(scope="session")
def odd(spark):
    return spark.createDataFrame([*odd_rows(), odd_rows()[9]], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer():
    from tradetally.llm.tokens import tokenizer_path

    return tokenizer_path("byte_bpe_50k.json")
