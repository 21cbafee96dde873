import os

import pytest

from tallyroll.llm.vocabularies import Ranks, read_ranks


@pytest.fixture(scope="session")
def tokenizer_folder() -> str:
    return os.environ.get("TOKENIZER_DIR") or pytest.skip(
        "TOKENIZER_DIR does not name the tokenizers' folder"
    )


@pytest.fixture(scope="session")
def ranks(tokenizer_folder) -> Ranks:
    return read_ranks(folder=tokenizer_folder)
