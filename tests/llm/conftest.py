import base64
import os

import pytest
import tiktoken

from cartwake.llm.bpe import MULTILINGUAL_RANKS, BytePairCodec

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="session")
def codec() -> BytePairCodec:
    return BytePairCodec.from_file()


@pytest.fixture(scope="session")
def other_tokenizer() -> tiktoken.Encoding:
    """Return an independent reference tokenizer that uses the same BPE ranks."""
    with open(
        os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS), "rb"
    ) as ranks_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, ranks_file)
        }
    return tiktoken.Encoding(
        "multilingual", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="session")
def corpus_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
