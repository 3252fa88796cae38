"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
from collections.abc import Callable, Iterator
from functools import cache
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tiktoken import Encoding
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from reelmart.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    find_run_starts,
    chunk_texts,
)
from reelmart.llm.rows import sanitise_utf8

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_CHUNK_BYTES = 1 << 21
_LONG_RUN_THRESHOLD = 4096
# The regex that byte-level tokenizers use to split text into words.
_PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def tokenize_documents(
    documents: DataFrame,
    max_tokens: int,
    tokenizer_path: str | None = None,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split into rows of at most ``max_tokens`` ids.

    Each row has ``doc_id``, a zero-based ``piece`` index, its ``start`` offset in the document,
    ``length``, and ``ids`` as little-endian 32-bit integers. Only documents over the limit are
    split, and only their first piece may be short. Null or empty text yields just ``eos_id``, and
    special token strings in the text are encoded as ordinary text. Document ids are only passed
    through, so duplicate rows are each tokenized.

    The tokenizer file is read on the driver and sent to the tasks. It defaults to
    ``DEFAULT_TOKENIZER`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer_json = path.read_text(encoding="utf-8")
    ranks = _get_merge_ranks(json.loads(tokenizer_json))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _build_encoder(tokenizer_json, ranks)
        for batch in batches:
            for chunk in chunk_texts(batch["text"], _CHUNK_BYTES):
                encoded = [encode(text) for text in batch["text"][chunk].to_pylist()]
                sizes = np.array([len(ids) for ids in encoded])
                token_ids = np.insert(
                    np.concatenate(encoded), sizes.cumsum(), eos_id
                ).astype("<u4")
                yield _split_into_pieces(
                    batch["doc_id"][chunk], token_ids, sizes + 1, max_tokens
                )

    texts = documents.select(
        documents["doc_id"].cast("long"), sanitise_utf8().alias("text")
    )
    return texts.mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, sizes: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    piece_counts = -(-sizes // max_tokens)
    doc_idx = np.repeat(np.arange(len(sizes)), piece_counts)
    piece_idx = concat_ranges(0, piece_counts)
    end = sizes[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * max_tokens
    length = np.minimum(end, max_tokens)
    buffers = [
        None,
        pa.py_buffer(4 * sizes_to_offsets(length)),
        pa.py_buffer(token_ids),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": end - length,
            "length": length,
            "ids": pa.Array.from_buffers(pa.large_binary(), len(doc_idx), buffers).cast(
                pa.binary()
            ),
        }
    )


def _build_encoder(
    tokenizer_json: str, ranks: dict[bytes, int] | None
) -> Callable[[str], np.ndarray]:
    """Build a function that encodes text as token ids using the tokenizer in ``tokenizer_json``.

    When :func:`_get_merge_ranks` provides ``ranks``, tiktoken produces the same ids several times
    faster. It is slow or overflows the stack on very long words or whitespace runs, so those texts
    fall back to the Hugging Face tokenizer, which each task builds only when needed.
    """
    fast_encoder = ranks and Encoding(
        "own", pat_str=_PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    @cache
    def get_hf_tokenizer() -> Tokenizer:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(text: str) -> np.ndarray:
        if fast_encoder and not _has_long_run(text):
            return np.array(fast_encoder.encode_ordinary(text), np.uint32)
        return np.array(
            get_hf_tokenizer().encode(text, add_special_tokens=False).ids, np.uint32
        )

    return encode


def _get_merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for plain byte-level BPE with ids in merge order, else return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_bpe = (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or model["dropout"]
        )
        and not (model["continuing_subword_prefix"] or model["end_of_word_suffix"])
        and all(token["special"] for token in config["added_tokens"])
    )
    if not is_plain_bpe:
        return None
    # Printable bytes map to themselves; the rest map to code points from 256 upwards.
    alphabet = sorted(map(ord, ByteLevel.alphabet()))
    byte_decoder = dict(zip(count(256), sorted(set(range(256)) - set(alphabet))))
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    ids = {token: model["vocab"].get(token) for token in [*map(chr, alphabet), *merged]}
    if None in ids.values() or any(
        ids[prev] >= ids[curr] for prev, curr in pairwise(merged)
    ):
        return None
    return {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in ids.items()
    }


def _has_long_run(text: str) -> bool:
    if len(text) <= _LONG_RUN_THRESHOLD:
        return False
    is_space = np.frombuffer(text.encode(), np.uint8) <= ord(" ")
    return (
        np.diff(find_run_starts(is_space), append=len(is_space)).max()
        > _LONG_RUN_THRESHOLD
    )
