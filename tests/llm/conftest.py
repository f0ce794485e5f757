import pytest
from tokenizers import Tokenizer

from evenbooks.llm.queries import (
    EOS_TOKEN_ID,
    TOKENIZER_FILE,
    read_table,
    load_default_tokenizer,
)
from evenbooks.llm.tokenizing import resolve_vocabulary_path
from tests.support.compare import rows


@pytest.fixture(scope="session")
def tokenizer(spark):
    return load_default_tokenizer(spark)


@pytest.fixture(scope="session")
def library_ids():
    """Return a reference encoder that tokenizes the full text with the tokenizers library and appends EOS."""
    reference_tokenizer = Tokenizer.from_file(resolve_vocabulary_path(TOKENIZER_FILE))
    reference_tokenizer.encode_special_tokens = True
    return lambda text: [
        *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]


@pytest.fixture(scope="session")
def small_documents(spark, data_dirs):
    return sorted(rows(read_table(spark, data_dirs["small"], "documents")))
