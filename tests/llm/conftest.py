"""Shared fixtures for the corpus tests."""

import pytest

from tagflow.llm.bpe import Vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary()


@pytest.fixture(params=[EDGE_CASE_TEXTS, []], ids=["odd", "empty"])
def texts(request: pytest.FixtureRequest) -> list[tuple[int | None, str | None]]:
    return request.param
