import os

import pytest
from tokenizers import Tokenizer

from ordermill.llm.tokens import DEFAULT_TOKENIZER, Encoder
from ordermill.sources.workspace import scratch_folder
from tests.llm.corpus import create_test_df


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_test_df(spark, [], "doc_id long, text string, source string")


@pytest.fixture(scope="session")
def no_labels(spark):
    return create_test_df(spark, [], "doc_id long, quality int, toxic int")


@pytest.fixture(scope="session")
def encoder(spark):
    return Encoder(spark)


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that calls the tokenizer directly and appends the EOS token ID."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="session")
def sample_docs(spark, sample_tables) -> list[tuple]:
    docs = spark.read.parquet(f"{sample_tables}/documents.parquet")
    return [tuple(row) for row in docs.select("doc_id", "text").collect()]


@pytest.fixture
def scratch(spark):
    with scratch_folder(spark, "test") as folder:
        yield folder
