"""The in-task building blocks, against their definitions."""

import re
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm.arrays import (
    iter_batch_slices,
    lengths_to_offsets,
    build_suffix_array,
    encode_tuples,
)
from ledgerloom.llm.bwt import Transform, merge_shards, encode_with_terminators
from ledgerloom.llm.texts import Texts

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


@hypothesis_settings
@given(st.lists(st.sampled_from([0, 1, 2**40]), max_size=60))
def test_suffix_array_sorts_the_suffixes(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.int64)).tolist() == expected


@hypothesis_settings
@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 2**32])] * 4), min_size=1))
def test_tuple_codes_tell_rows_apart_beyond_a_machine_word(rows):
    codes = encode_tuples(np.array(rows).T).tolist()
    assert len(set(zip(codes, rows))) == len(set(codes)) == len(set(rows))


@hypothesis_settings
@given(st.lists(st.none() | st.text("aé \n\x0b\x00\xa0", max_size=9)))
def test_words_never_reach_into_the_next_text(texts):
    words = Texts.of(pa.array(["cut off", *texts], pa.string())[1:]).split()
    spelled = words.vocabulary.to_arrow().take(words.ids).cast("string").to_pylist()
    found = [spelled[start:end] for start, end in zip(words.offsets, words.offsets[1:])]
    assert found == [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]


def test_a_sequence_longer_than_a_batch_stays_whole():
    batches = iter_batch_slices(lengths_to_offsets([2, 2, 9, 1, 0]), 4)
    assert list(batches) == [slice(0, 2), slice(2, 3), slice(3, 5)]


_CHUNKS = st.lists(st.sampled_from([b"\x00", b"a", b"\xff", b"abcabcab"]), max_size=6)


@hypothesis_settings
@given(
    st.lists(_CHUNKS.map(b"".join), min_size=3), st.integers(1, 3), st.integers(1, 30)
)
def test_merged_transforms_order_all_suffixes_and_give_common_prefixes(
    strings, count, depth
):
    symbols, offsets = encode_with_terminators(Texts.of(pa.array(strings, pa.binary())))
    dealt = [np.arange(first, len(strings), count) for first in range(count)]
    shards = [Transform.of(symbols, offsets, numbers) for numbers in dealt]
    positions, common = merge_shards(shards, symbols, depth)

    heads = [
        string[start:][:depth] for string in strings for start in range(len(string) + 1)
    ]
    merged = [heads[position] for position in positions]
    assert sorted(positions) == list(range(len(heads)))
    assert merged == sorted(merged)
    assert common.tolist() == [
        len(commonprefix(pair)) for pair in zip([b"", *merged], merged)
    ]
