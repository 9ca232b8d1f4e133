"""Check that word-by-word encoding exactly matches the tokenizer's output on full texts."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskloom.llm import tokens, word_memory
from riskloom.llm.tasks import split_text_chunks
from riskloom.llm.tokens import Encoder, encoder_for
from tests.llm.corpus import edge_case_documents, measure_peak_memory, generate_prose

_EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u2003\u3000\x00.,'-aZ9é字。😀",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]
_TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(_EDGE_CASE_FRAGMENTS)).map("".join) | st.text(), min_size=1
)


def encode_per_text(encoder, texts, end_id=None):
    ids, bounds = encoder.encode(pa.array(texts), end_id)
    return [token_ids.tolist() for token_ids in np.split(ids, bounds[1:-1])]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(texts=_TEXTS_STRATEGY, chunk_bytes=st.sampled_from([1, 5, 1000]))
def test_ids_and_spans_match_full_text_tokenization(
    vocabulary, encode, texts, chunk_bytes
):
    encoder = encoder_for(vocabulary)
    with patch("riskloom.llm.tasks._STRETCH_BYTES", chunk_bytes):
        assert encode_per_text(encoder, texts) == [encode(text).ids for text in texts]
        spans = [
            span for chunk in encoder.spans(pa.array(texts)) for span in zip(*chunk)
        ]
    text_offsets = np.cumsum([0, *map(len, texts)])
    expected = [
        (start + offset, end + offset)
        for text, offset in zip(texts, text_offsets)
        for start, end in encode(text).offsets
    ]
    assert spans == expected


@pytest.mark.parametrize("passage", ["。字天地", "слово ", "1,"])
def test_long_texts_without_ascii_words_are_chunked(passage):
    chunks = split_text_chunks(
        pa.array([passage * 1_000_000]), tokens._SAFE_TOKEN_BOUNDARY
    )
    assert max(chunk[0].as_buffer().size for chunk in chunks) < 1 << 20


def test_long_text_is_encoded_with_bounded_memory(vocabulary, encode):
    passage = f"\n{generate_prose(1, 3000)}"
    encoder = encoder_for(vocabulary)
    repeats = 20_000_000 // len(passage)
    texts = pa.array(["", passage * repeats])
    expected = encode(passage).ids
    assert (
        encode_per_text(encoder, [passage * 2])
        == [encode(passage * 2).ids]
        == [expected * 2]
    )

    (ids, bounds), encode_peak_bytes = measure_peak_memory(
        lambda: encoder.encode(texts, end_id=1)
    )
    num_spans, spans_peak_bytes = measure_peak_memory(
        lambda: sum(len(ends) for _, ends in encoder.spans(texts))
    )
    assert np.array_equal(ids, np.r_[1, np.tile(expected, repeats), 1])
    assert bounds.tolist() == [0, 1, len(ids)] and num_spans == len(ids) - 2
    assert encode_peak_bytes < 4 * texts.nbytes and spans_peak_bytes < 2 * texts.nbytes


def test_word_cache_collisions_do_not_change_token_ids(vocabulary, encode, monkeypatch):
    monkeypatch.setattr(word_memory, "_SLOT_BITS", 3)
    encoder = Encoder(vocabulary)
    texts = [text or "" for _, text in edge_case_documents()]
    for _ in range(2):
        assert encode_per_text(encoder, texts, end_id=7) == [
            [*encode(text).ids, 7] for text in texts
        ]


def test_other_tokenizers_fall_back_to_full_text_encoding(word_vocabulary):
    tokenizer = Tokenizer.from_str(word_vocabulary.definition)
    texts = ["", generate_prose(1, 40), "A  B"]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encode_per_text(Encoder(word_vocabulary), texts) == expected
