import os
import random
from pathlib import Path

import pytest


@pytest.fixture
def chance():
    return random.Random(11)


@pytest.fixture(scope="session")
def tokenizer_folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR must name the folder with the tokenizer files.")
    return Path(os.environ["TOKENIZER_DIR"])
