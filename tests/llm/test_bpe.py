import base64
import hashlib
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from lorelake.llm.bpe import (
    SPLIT_PATTERN,
    decode_tokens,
    encode_texts,
    resolve_tokenizer_uri,
)
from lorelake.llm.pieces import split_texts
from lorelake.llm.queries import VOCABULARY, token_round_trip
from lorelake.llm.transducer import START_STATE, StreamDecoder, Transducer, Vocabulary
from tests.helpers import rows, values
from tests.llm.corpus import documents, create_df, prose, with_conflicting_columns


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.parse(
        Path(resolve_tokenizer_uri(VOCABULARY).removeprefix("file://"))
        .read_text()
        .splitlines()
    )


@pytest.fixture(scope="module")
def spellings(vocabulary):
    return vocabulary.spellings()


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


def reference_bpe_encode(ranks, data):
    parts = [bytes([byte]) for byte in data]
    while merges := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        i = min(merges)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


@pytest.mark.parametrize("seed", range(20))
def test_transducer_matches_reference_bpe_even_with_small_table(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b", b"c"]
    ranks = {bytes([byte]): byte for byte in range(256)}
    while len(tokens) < 40:
        left, right = rng.choices(tokens, k=2)
        if left + right not in ranks and reference_bpe_encode(ranks, left + right) == [
            ranks[left],
            ranks[right],
        ]:
            ranks[left + right] = len(ranks)
            tokens.append(left + right)
    transducer = Transducer(
        Vocabulary(ranks),
        max_states=rng.choice([7, 10_000]),
        table_bits=rng.choice([3, 12]),
    )
    for _ in range(100):
        data = b"".join(rng.choices(tokens, k=rng.randint(0, 6)))[:80]
        assert transducer.encode(data) == reference_bpe_encode(ranks, data)
    batch = [b"".join(rng.choices(tokens, k=12))[:12] for _ in range(100)]
    ids, counts = transducer.encode_rows(np.array(list(map(list, batch)), np.uint8))
    assert list(map(list, np.split(ids, counts.cumsum()[:-1]))) == [
        reference_bpe_encode(ranks, row) for row in batch
    ]


def test_transducer_emits_tokens_with_bounded_lag(vocabulary, spellings):
    for data in (b"a" * 20_000, prose(1, 3_000).replace(" ", "").encode()):
        transducer, state, bytes_emitted = Transducer(vocabulary), START_STATE, 0
        for bytes_read in range(1, len(data) + 1):
            state, tokens = transducer.feed(data[bytes_read - 1 : bytes_read], state)
            bytes_emitted += sum(len(spellings[token]) for token in tokens)
            assert bytes_read - bytes_emitted < 40
        assert (
            b"".join(spellings[token] for token in transducer.encode(b"", state))
            == data[bytes_emitted:]
        )


def test_rejects_invalid_vocabularies():
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary({b"a": 0})
    with pytest.raises(ValueError, match="rank behind"):
        Vocabulary(byte_ranks | {b"abc": 256, b"ab": 257})


@settings(deadline=None)
@given(
    st.lists(st.one_of(st.text(max_size=3).map(str.encode), st.binary(max_size=3))).map(
        b"".join
    ),
    st.integers(1, 5),
)
def test_streaming_decode_matches_one_shot_decode(
    vocabulary, spellings, data, chunk_size
):
    decoder = StreamDecoder(spellings)
    ids = [vocabulary.ranks[bytes([byte])] for byte in data]
    streamed = (
        "".join(
            decoder.feed(ids[i : i + chunk_size])
            for i in range(0, len(ids), chunk_size)
        )
        + decoder.finish()
    )
    assert streamed == data.decode(errors="replace")


def test_decoder_buffers_multibyte_characters_until_complete(vocabulary, spellings):
    decoder = StreamDecoder(spellings)
    assert [
        decoder.feed([vocabulary.ranks[bytes([byte])]]) for byte in "😀é".encode()
    ] == ["", "", "", "😀", "", "é"]


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{M}", r"\p{N}", r"\s"])
def test_unicode_character_classes_match_tiktoken(kind):
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    matcher = tiktoken.Encoding(
        "test", pat_str=kind, mergeable_ranks=byte_ranks, special_tokens={}
    )
    (matched,) = split_texts(pa.array([characters]), regex.compile(kind))
    assert set(matched) == set(matcher.decode(matcher.encode_ordinary(characters)))


def test_encode_texts_matches_tiktoken_and_round_trips(spark, tiny, library):
    texts = [
        None,
        "",
        " ",
        "it's  \n\n 12345 <|endoftext|>",
        "\x1c \x85\xa0\x00\ufeff x",
        "한국어 😀 नमस्ते",
    ] * 2
    texts += ["a\u088f's \U000323b0'll 1\U00011de0't"]
    texts += [
        "ab" * 5_000,
        " " * 3_000 + "x",
        prose(1, 300_000),
        *values(tiny.as_stored("documents"), "text"),
    ]
    encoded_df = encode_texts(
        with_conflicting_columns(documents(spark, texts)),
        resolve_tokenizer_uri(VOCABULARY),
        decode_again=True,
    )
    expected = [
        (doc_id, library.encode_ordinary(text or ""), text or "")
        for doc_id, text in enumerate(texts)
    ]
    assert rows(encoded_df, "doc_id", "token_ids", "decoded") == expected


def test_token_unreachable_by_merges_only_matches_whole_piece(spark, tmp_path):
    tokens = [*(bytes([byte]) for byte in range(256)), b"abc"]
    (tmp_path / "ranks").write_text(
        "".join(
            f"{base64.b64encode(token).decode()} {rank}\n"
            for rank, token in enumerate(tokens)
        )
    )
    encoded_df = encode_texts(
        documents(spark, ["", "abc", "abcd"]), str(tmp_path / "ranks")
    )
    assert rows(encoded_df, "doc_id", "token_ids") == [
        (0, []),
        (1, [256]),
        (2, list(b"abcd")),
    ]


def test_decode_tokens_handles_null_invalid_and_truncated_input(spark, library):
    id_lists = [
        None,
        [],
        library.encode_ordinary("añ😀"),
        [None, -5, 10**6],
        library.encode_ordinary("🦩")[:-1],
    ]
    decoded_df = decode_tokens(
        create_df(spark, "n int, token_ids array<int>", enumerate(id_lists)),
        resolve_tokenizer_uri(VOCABULARY),
    )
    assert rows(decoded_df, "n", "decoded") == list(
        enumerate(["", "", "añ😀", "�" * 3, "�"])
    )


def test_encode_texts_handles_empty_input(spark):
    assert (
        rows(encode_texts(documents(spark, []), resolve_tokenizer_uri(VOCABULARY)))
        == []
    )


def test_token_round_trip_hashes_match_tiktoken(spark, small, library):
    def compute_expected(text):
        ids = library.encode_ordinary(text)
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )

    texts = rows(small.as_stored("documents"), "doc_id", "text")
    assert rows(token_round_trip(spark, small.data_dir)) == [
        (doc_id, *compute_expected(text or "")) for doc_id, text in texts
    ]
