"""Test chunking against direct tokenization, and packing against naive best-fit decreasing."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelmart.llm import queries
from reelmart.llm.packing import assemble_sequences, place_pieces, plan_slots
from reelmart.llm.tokens import tokenize_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    documents,
    frame,
    generate_text,
    stored_rows,
)


def _split_into_chunks(
    rows: list[tuple], capacity: int, tokenizer_file: str = "byte_bpe_50k.json"
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file)
    )
    tokenizer.encode_special_tokens = True
    chunks = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        boundaries = [0, *reversed(range(len(token_ids), 0, -capacity))]
        for chunk_idx, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            token_bytes = np.array(token_ids[start:end], "<u4").tobytes()
            chunks.append((doc_id, chunk_idx, start, end - start, token_bytes))
    return chunks


def _pack_best_fit(lengths: list[int], capacity: int) -> list[int]:
    bin_loads: list[int] = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    return sorted(bin_loads)


def _get_sequence_lengths(placements: list[tuple[int, int, int]]) -> list[int]:
    """Assert (sequence_id, offset, length) rows are contiguous and return sorted sequence lengths."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


@pytest.mark.parametrize("seed", range(20))
def test_packing_plan_matches_best_fit_decreasing(seed):
    rng = random.Random(seed)
    lengths = rng.choices([rng.randint(1, 64) for _ in range(2 + seed)], k=300)
    placements = [
        (
            slots.first_sequence + slot_idx // slots.per_sequence,
            slots.first_offset + slot_idx % slots.per_sequence * slots.length,
            slots.length,
        )
        for slots in plan_slots(Counter(lengths), 64)
        for slot_idx in range(slots.pieces)
    ]
    assert _get_sequence_lengths(placements) == _pack_best_fit(lengths, 64)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_full_text_tokenization(spark, name):
    rng = random.Random(2)
    fragments = [
        *"   \n\t\r\x1c\x85\u00a0\u2003\u3000'.,1é영",
        "'s",
        "'ll",
        "It",
        "a",
        "<|endoftext|>",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(40)))) for n in range(600)
    ]
    rows += [*EDGE_CASE_ROWS, (999, generate_text(rng, 30_000))]
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    assert sort_rows(tokenize_documents(documents(spark, rows), 16, path)) == sort_rows(
        _split_into_chunks(rows, 16, name)
    )


def test_sequences_contain_each_chunk_exactly_once(spark):
    rng = random.Random(3)
    rows = [
        *EDGE_CASE_ROWS,
        *((n, generate_text(rng, rng.choice([3, 3, 9, 200]))) for n in range(150)),
    ]
    placements_df = place_pieces(tokenize_documents(documents(spark, rows), 32), 32)
    expected = _split_into_chunks(rows, 32)
    placements = sort_rows(placements_df.select("sequence_id", "offset", "length"))
    assert _get_sequence_lengths(placements) == _pack_best_fit(
        [chunk[3] for chunk in expected], 32
    )
    unpacked = [
        (
            chunk.doc_id,
            chunk.piece,
            sequence.ids[4 * chunk.offset : 4 * (chunk.offset + chunk.length)],
        )
        for sequence in assemble_sequences(placements_df).collect()
        for chunk in sequence.pieces
    ]
    assert sort_rows(unpacked) == sort_rows(
        (doc_id, chunk_idx, ids) for doc_id, chunk_idx, _, _, ids in expected
    )


def test_preserves_extra_columns_and_overwrites_existing_placements(spark):
    schema = "length long, rank string, row string, offset string"
    placements_df = place_pieces(
        frame(spark, schema, [(3, "a", None, "x"), (1, "b", "c", "y")]), 4
    )
    assert sort_rows(placements_df) == [(1, "b", "c", 0, 3), (3, "a", None, 0, 0)]


@pytest.mark.parametrize("length", [None, 0, 5])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 4"):
        place_pieces(frame(spark, "length long", [(length,)]), 4)


def test_empty_input_returns_no_rows(spark):
    assert queries.pack_documents(documents(spark, [])).count() == 0


def test_query_packs_entire_sample_corpus(spark, corpus_dir):
    expected = _split_into_chunks(
        stored_rows(corpus_dir, "documents", "doc_id", "text"), 2048
    )
    actual = queries.best_fit_packing(spark, corpus_dir).collect()
    assert sort_rows(row[:5] for row in actual) == sort_rows(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected
    )
    placements = [(row.sequence_id, row.offset, row.length) for row in actual]
    assert _get_sequence_lengths(placements) == _pack_best_fit(
        [chunk[3] for chunk in expected], 2048
    )
