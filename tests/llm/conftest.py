import os
import random
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(__file__)))

SCHEMA = "doc_id long, text string, lang string, kept boolean, component_id string"


@pytest.fixture(scope="session")
def tokenizers():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def texts():
    """Made-up texts: near copies, exact copies, awkward characters, null."""
    draw = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    found = [None, "", " \n\t", "one", "One  two three", "it's 1,000 naïve 🙂\r\n日本<|endoftext|>", "x" * 3000]
    for _ in range(6):
        base = [draw.choice(words) for _ in range(draw.randint(30, 90))]
        for edits in (0, 0, 1, 1, 2, 3, 5):
            copy = list(base)
            for _ in range(edits):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            found.append(" ".join(copy))
    return found


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as documents, with columns called like results."""
    return spark.createDataFrame([(i, t, "en", None, "x") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
