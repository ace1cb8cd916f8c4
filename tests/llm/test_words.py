import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stopwise.llm.words import (
    WHITESPACE_LOWER_TABLE,
    distinct_in_segments,
    iter_batch_slices,
    split_words,
)
from tests.llm.support import EDGE_CASE_TEXTS, ascii_lower, words_of


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAé😀 \t\n\x00\x1c.", max_size=90), max_size=6))
def test_split_words_matches_reference_and_hashes_without_collisions(texts):
    texts = [*texts, *EDGE_CASE_TEXTS]
    expected = [words_of(ascii_lower(text)) for text in texts]
    words = split_words(
        pa.array(["skipped", *texts], pa.string())[1:], WHITESPACE_LOWER_TABLE
    )
    decoded_words = [
        word.decode()
        for word in words.spellings(np.arange(len(words.starts))).to_pylist()
    ]
    assert [
        decoded_words[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ] == expected
    hashes = words.hashes()
    assert (
        len(set(zip(decoded_words, hashes)))
        == len(set(decoded_words))
        == len(set(hashes))
    )
    assert np.diff(distinct_in_segments(hashes, words.bounds)[1]).tolist() == [
        len(set(doc_words)) for doc_words in expected
    ]


def test_slices_cover_batch_and_isolate_oversized_text():
    texts = pa.array(["ab", None, "c" * 50, "d", "e", "f", "g"])
    assert [
        (batch_slice.start, batch_slice.stop)
        for batch_slice in iter_batch_slices(texts, 10, 3)
    ] == [(0, 2), (2, 3), (3, 6), (6, 7)]
