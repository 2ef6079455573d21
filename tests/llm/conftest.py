"""Tokenizer fixtures, a reference text encoder and a deterministic Hypothesis profile."""

from functools import cache

import pytest
from hypothesis import HealthCheck
from hypothesis import settings as example_settings
from tokenizers import Tokenizer

from epitherm.llm.tokenizer import Vocabulary, load_vocabulary

example_settings.register_profile(
    "repeatable",
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
example_settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def byte_bpe() -> Vocabulary:
    return load_vocabulary("byte_bpe_50k.json", by_word=True)


@pytest.fixture(scope="session")
def word_bpe() -> Vocabulary:
    return load_vocabulary("word_bpe_49k.json", by_word=True)


@pytest.fixture(scope="session")
def plain_ids():
    load_tokenizer = cache(Tokenizer.from_str)
    return (
        lambda vocabulary, text: load_tokenizer(vocabulary.definition)
        .encode(text, add_special_tokens=False)
        .ids
    )
