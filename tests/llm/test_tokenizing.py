import json
import random
import string
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hoistway.llm.arrays import Ragged
from hoistway.llm.tokenizing import TextEncoder, resolve_vocabulary_path
from hoistway.llm.word_cache import WordCache
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text


@pytest.mark.parametrize(
    ("name", "changes"),
    [
        ("byte_bpe_50k.json", {}),
        ("word_bpe_49k.json", {}),
        ("byte_bpe_50k.json", {"normalizer": {"type": "Prepend", "prepend": ">"}}),
    ],
)
def test_token_ids_match_full_text_tokenization(name, changes):
    tokenizer_json = json.dumps(
        json.loads(Path(resolve_vocabulary_path(name)).read_text()) | changes
    )
    encoder = TextEncoder(tokenizer_json)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)

    def assert_encodings_match(texts):
        ids = encoder.encode(pa.array(texts, pa.string()), 7)
        assert [row.tolist() for row in ids] == [
            [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 7]
            for text in texts
        ]

    assert_encodings_match(EDGE_CASE_TEXTS[1:])
    whitespace = [chr(code) for code in range(0x3001) if chr(code).isspace()]
    assert_encodings_match(
        [
            f"a{first}{second}{third}b"
            for first in whitespace
            for second in " \n"
            for third in ("", " ", "\n")
        ]
    )
    suffixes = ("", "s", "re b", "!'s", "1", "\u0338", " \n")
    assert_encodings_match(
        [
            f"{word}{punct}{suffix}"
            for word in ("It", " we'r")
            for punct in string.punctuation
            for suffix in suffixes
        ]
    )
    alphabet = sorted(set("".join(EDGE_CASE_TEXTS[1:]))) + [" "] * 10
    settings(deadline=None, database=None)(
        given(st.lists(st.text(st.sampled_from(alphabet)), max_size=4))(
            assert_encodings_match
        )
    )()


def test_small_cache_stays_correct_under_evictions_and_collisions():
    cache = WordCache(lambda texts: [list(text.encode()) for text in texts], size=2000)
    rng = random.Random(1)
    for _ in range(30):
        text = generate_text(rng, 40)
        assert cache.encode(Ragged.of_bytes(pa.array([text]))).values.tolist() == list(
            text.encode()
        )
