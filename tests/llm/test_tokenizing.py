from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from matchlens.llm import tokenizing
from matchlens.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

FRAGMENTS = [
    *" \n\t\r\v\x1c\x85\xa0 　.,'#0aZéΣ漢🙂́",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=6
)


@cache
def loaded(name):
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text()
    return Tokenizer.from_str(tokenizer_json), Encoder(tokenizer_json)


def assert_same_ids(tokenizer, encoder, texts):
    ids, offsets = encoder.encode(pa.array(["left out", *texts], pa.string())[1:])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=300, deadline=None)
@given(texts=TEXTS)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    assert_same_ids(*loaded(name), texts)


@pytest.mark.parametrize("limit, value", [("MEMORY_BYTES", 5000), ("MEMORY_SLOTS", 7)])
def test_cache_eviction_and_hash_collisions_do_not_change_ids(
    monkeypatch, limit, value
):
    monkeypatch.setattr(tokenizing, limit, value)
    tokenizer, _ = loaded("byte_bpe_50k.json")
    encoder = Encoder(tokenizer.to_str())
    for seed in range(4):
        assert_same_ids(tokenizer, encoder, [generate_text(150, seed)])


@pytest.mark.parametrize(
    "options",
    [{"use_regex": False, "add_prefix_space": False}, {"add_prefix_space": True}],
)
def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(options):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(**options)
    assert_same_ids(tokenizer, Encoder(tokenizer.to_str()), EDGE_CASE_TEXTS[1:])
