import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from hazeline.llm.plans import BYTE_BPE
from hazeline.llm.vocabularies import tokenizer_path


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"], strict=True))


@pytest.fixture(scope="session")
def byte_bpe():
    return Tokenizer.from_file(tokenizer_path(BYTE_BPE))
