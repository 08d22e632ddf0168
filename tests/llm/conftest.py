import os

import pytest
from pyspark.sql import functions as F

# Texts made up for the tests: empty, null, odd white space, special tokens, other scripts.
ODD_TEXTS = [
    None,
    "",
    " ",
    "a",
    "The cat sat on the mat. The cat sat!",
    "don't  stop\n\n \n now\t",
    "Straße ΑΣ İstanbul é é 日本語 テスト",
    "one<|endoftext|>two <|endoftext|> three",
    "aaaaaaaa aaa 12,345.67 x\x1cy ​﻿ z",
    "word " * 5000,
    "x" * 30000,
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts with null, repeated and negative ids, a repeated row, and columns named like results."""
    rows = [(i - 2, t) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id"), (None, None), (3, "another text under id 3"), (2, ODD_TEXTS[4])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    return docs.withColumns({"shard": F.lit("a"), "row_key": F.lit(1), "score": F.lit(None).cast("double"), "component_id": F.lit("b")})


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def tokenizer_file():
    def read(name):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
            return f.read()

    return read
