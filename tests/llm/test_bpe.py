import hashlib
import json
import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakeferry.llm import bpe
from lakeferry.llm.bpe import Vocabulary, decode_tokens, encode_texts
from lakeferry.llm.tables import BYTE_VOCABULARY, WORD_VOCABULARY
from lakeferry.sources.local import create_local_dataframe
from tests.llm.support import (
    documents,
    collect_ordered_column,
    generate_random_text,
    tokenizer_file,
)

VOCABULARY_FILES = [WORD_VOCABULARY, BYTE_VOCABULARY]
EDGE_CASE_TEXTS = [
    "",
    " \t\n",
    "It's they'LL ''s 123 ½ ΟΔΟΣ İstanbul ß e\u0301 \u212b 中文 😀\x00\x1c\x85\xa0x  y \n z ",
    "a<|endoftext|>b <|startoftext|><|ENDOFTEXT|> <|endoftext|",
    "a" * 63 + " " + "b" * 64 + " " + "ab" * 40 + " " + "=" * 5000,
    "".join(random.Random(0).choices("etaoinshr", k=20_000)),
]


@cache
def both(name):
    return Vocabulary.from_file(tokenizer_file(name)), Tokenizer.from_file(
        tokenizer_file(name)
    )


def load_tokenizer_definition(name):
    return json.loads(Path(tokenizer_file(name)).read_text(encoding="utf-8"))


def assert_encodings_match(vocabulary, reference_tokenizer, texts):
    ids, offsets = vocabulary.encode(pa.array(texts, pa.string()))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert (
            ids[start:end].tolist()
            == reference_tokenizer.encode(text, add_special_tokens=False).ids
        ), ascii(text[:80])


@pytest.mark.parametrize("name", VOCABULARY_FILES)
def test_encoding_matches_reference_for_all_bmp_characters(name):
    characters = [
        chr(code_point)
        for code_point in range(0x10000)
        if not 0xD800 <= code_point < 0xE000
    ]
    assert_encodings_match(
        *both(name),
        [f"a{char}1{char}. {char}\u0323\u0301 a {char}  " for char in characters],
    )


@pytest.mark.parametrize("name", VOCABULARY_FILES)
@settings(deadline=None)
@given(texts=st.lists(st.text() | st.text("  \n\xa0'sltABé.1"), max_size=4))
def test_encoding_matches_reference_for_arbitrary_texts(name, texts):
    assert_encodings_match(*both(name), texts)


@pytest.mark.parametrize(
    "change",
    [
        {"normalizer": {"type": "NFKC"}, "added_tokens": []},
        {"normalizer": {"type": "Lowercase"}, "added_tokens": []},
        {
            "pre_tokenizer": {
                "type": "ByteLevel",
                "add_prefix_space": True,
                "trim_offsets": True,
                "use_regex": True,
            }
        },
    ],
)
def test_encoding_matches_reference_with_config_overrides(change):
    definition = json.dumps(load_tokenizer_definition(BYTE_VOCABULARY) | change)
    assert_encodings_match(
        Vocabulary(definition), Tokenizer.from_str(definition), EDGE_CASE_TEXTS
    )


@pytest.mark.parametrize("name", VOCABULARY_FILES)
def test_encoding_and_decoding_match_reference_for_edge_cases(spark, name):
    vocabulary, reference_tokenizer = both(name)
    texts = [None, *EDGE_CASE_TEXTS]
    result_df = decode_tokens(
        encode_texts(documents(spark, texts), vocabulary), vocabulary
    )
    expected = [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert collect_ordered_column(result_df, "token_ids") == expected
    single_pass_df = encode_texts(documents(spark, texts), vocabulary, decode=True)
    assert collect_ordered_column(single_pass_df, "decoded") == collect_ordered_column(
        result_df, "decoded"
    )
    assert collect_ordered_column(result_df, "decoded") == [
        reference_tokenizer.decode(ids, skip_special_tokens=False) for ids in expected
    ]


@pytest.mark.parametrize("limit", [0, 1500, 1 << 20])
def test_cache_state_does_not_affect_encoding(monkeypatch, limit):
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", limit)
    rng, (vocabulary, reference_tokenizer) = random.Random(limit), both(BYTE_VOCABULARY)
    for _ in range(20):
        texts = [
            generate_random_text(rng, rng.choice([1, 60]), "ab"),
            "a <|endoftext|>",
        ]
        assert 50256 not in vocabulary.encode(pa.array(texts), special_tokens=False)[0]
        assert_encodings_match(vocabulary, reference_tokenizer, texts)
        assert_encodings_match(vocabulary, reference_tokenizer, texts[:1])


def test_byte_level_vocabulary_round_trips_text(spark):
    vocabulary = both(BYTE_VOCABULARY)[0]
    encoded_df = encode_texts(
        documents(spark, EDGE_CASE_TEXTS), vocabulary, special_tokens=False
    )
    assert (
        collect_ordered_column(decode_tokens(encoded_df, vocabulary), "decoded")
        == EDGE_CASE_TEXTS
    )
    assert all(
        50256 not in ids for ids in collect_ordered_column(encoded_df, "token_ids")
    )


def test_decoding_skips_null_and_unknown_ids(spark):
    df = create_local_dataframe(
        spark,
        "doc_id long, token_ids array<int>",
        [(0, None), (1, [0, None, -1, 10**6, 1]), (2, [2])],
    )
    assert collect_ordered_column(
        decode_tokens(df.coalesce(1), both(WORD_VOCABULARY)[0]), "decoded"
    ) == ["", '! "', "#"]


def test_rejects_unsupported_tokenizer_config():
    with pytest.raises(ValueError, match="decoder"):
        Vocabulary(
            json.dumps(
                load_tokenizer_definition(BYTE_VOCABULARY)
                | {"decoder": {"type": "WordPiece"}}
            )
        )
