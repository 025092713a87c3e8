import os

import pytest


@pytest.fixture(scope="session")
def medium_inputs(small_inputs) -> str:
    return os.path.join(os.path.dirname(small_inputs), "sf0.01")
