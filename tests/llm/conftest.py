import os

import pytest

DOCS = "doc_id long, text string, source string, part int, row string"


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents with extra columns whose names clash with those used inside the operators."""

    def make(rows):
        return spark.createDataFrame([(doc_id, text, None, 1, "x") for doc_id, text in rows], DOCS).repartition(3)

    return make
