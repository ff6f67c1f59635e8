"""Packed sequences give every document back, and leave little room unused. All texts are made up for the tests."""

import os
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from vitrine.llm.packing import MOST_PADDING, Plan, packed_documents

WINDOW = 32


def _vocabulary(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _read_back(rows):
    """Ids of every doc_id by sequence order, and the used length of each sequence; checks that nothing overlaps."""
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length > 0
        sequences[r.sequence_id].append((r.offset, r.length))
        documents[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
    used = {}
    for number, pieces in sequences.items():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        used[number] = at
    return {d: [i for _, ids in sorted(pieces) for i in ids] for d, pieces in documents.items()}, used


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_every_document_is_read_back(spark, vocabulary):
    texts = [(1, None), (2, ""), (3, "One  two\tthree\n\nfour"), (4, "word " * 500), (5, "É, don't! 42"), (6, "x" * 3000),
             *((i, "the cat sat on the mat " * (i % 5)) for i in range(7, 60))]
    documents = spark.createDataFrame([(i, t, 0, "s") for i, t in texts], "doc_id long, text string, length int, ids string")
    read, used = _read_back(packed_documents(documents, _vocabulary(vocabulary), WINDOW).collect())
    tokenizer = Tokenizer.from_file(_vocabulary(vocabulary))
    assert read == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in texts}
    assert sorted(used.values())[1] >= WINDOW - MOST_PADDING and max(used.values()) <= WINDOW


def test_repeated_ids_are_documents_of_their_own_and_no_documents_make_no_sequences(spark):
    rows = [(1, "a b"), (1, "a b"), (None, "c")]
    packed = packed_documents(spark.createDataFrame(rows, "doc_id long, text string"), _vocabulary(), WINDOW).collect()
    assert sorted((r.doc_id or 0, r.length) for r in packed) == [(0, 2), (1, 3), (1, 3)]
    assert packed_documents(spark.createDataFrame([], "doc_id long, text string"), _vocabulary()).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.integers(1, 60).flatmap(lambda w: st.tuples(st.just(w), st.dictionaries(st.integers(1, w), st.integers(1, 40), max_size=12))))
def test_plans_place_every_token_once(case):
    window, counts = case
    plan = Plan(counts, window)
    length = np.repeat(np.array(list(counts), int), list(counts.values()))
    rank = np.concatenate([np.arange(n) for n in counts.values()] or [np.zeros(0, int)])
    tokens, cells = np.zeros(len(length), int), set()
    for rows, before, size, sequence, offset in plan.places(length, rank):
        assert (tokens[rows] == before).all()
        tokens[rows] += size
        for q, o, n in zip(sequence, offset, size, strict=True):
            taken = {(q, o + i) for i in range(n)}
            assert not taken & cells and o + n <= window
            cells |= taken
    assert (tokens == length).all()
    assert plan.sequences * window - len(cells) <= MOST_PADDING * plan.sequences + window


def test_one_frequent_length_is_cut_to_fill_the_windows():
    plan = Plan({3000: 1_000_000}, 4096)
    assert plan.sequences * 4096 - 3_000_000_000 < 4096
