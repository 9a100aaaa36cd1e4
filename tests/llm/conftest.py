import os

import pytest

from spreadwatch.llm.queries import TOKENIZER_FILE
from spreadwatch.llm.tokens import read_tokenizer


@pytest.fixture(scope="session")
def tokenizer() -> str:
    """Return the tokenizer definition used by the named queries."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder of the tokenizer files")
    return read_tokenizer(TOKENIZER_FILE)
