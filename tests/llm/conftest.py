import os

import pytest
from pyspark.sql import SparkSession

from sinopse.llm.texts import tokenizer_file


@pytest.fixture(scope="session")
def piece_model() -> bytes:
    return tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="session")
def word_definition() -> bytes:
    return tokenizer_file("word_bpe_49k.json")


@pytest.fixture(scope="session")
def documents(spark: SparkSession):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))


@pytest.fixture(scope="session")
def odd_texts(spark: SparkSession):
    """Made-up rows with nulls, blanks, repeats, special strings, a long text and clashing extra columns."""
    texts = [None, "", " ", "\n\n", "a", " a  b ", "a<s>b </s>  ﬁ x\t\r\ny", "<|endoftext|> Σας ΑΣ\x01 b", "日本語 テキスト 🙂 é é",
             "the same words again and again " * 3, "the same words again and again " * 3, "x" * 5000, "long text with many words, " * 4000, "▁ ▁▁ a▁b"]
    rows = [(i, text, None, "s", -1, "node", 7) for i, text in enumerate(texts)] + [(None, "no id", "en", None, None, None, None), (4, "a", "en", "s", 1, "x", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, node string, n_tokens long")
