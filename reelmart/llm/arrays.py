"""Helpers for tasks that process a batch of texts as flat arrays."""

import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

# Odd constant for multiplicative hashing; it mixes a value into the high bits of a 64-bit word.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_CASE_FOLD_TABLE = np.array(
    [
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
        for character in map(chr, range(1 << 16))
    ],
    np.uint16,
)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated item, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = sizes_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def runs(values: np.ndarray) -> list[slice]:
    """Return a slice for each run of equal values."""
    bounds = [*find_run_starts(values).tolist(), len(values)]
    return [slice(start, stop) for start, stop in zip(bounds, bounds[1:])]


def chunk_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into consecutive chunks that exceed ``limit`` by at most their last item."""
    return runs(sizes_to_offsets(sizes)[:-1] // limit)


def chunk_texts(texts: pa.Array, limit: int) -> list[slice]:
    """Apply :func:`chunk_by_size` to byte lengths, bounding task memory for any batch size."""
    return chunk_by_size(pc.binary_length(texts).to_numpy() + 1, limit)


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts, and offsets per :func:`sizes_to_offsets`."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def casefold_characters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points, with a 0 after each text, and the text offsets.

    Letters, marks and digits in the Basic Multilingual Plane are lowercased; any other character
    becomes 0. Offsets follow :func:`sizes_to_offsets`.
    """
    codes = np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    return _CASE_FOLD_TABLE.take(codes, mode="clip"), sizes_to_offsets(
        [len(text) + 1 for text in texts]
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """View each sliding window of eight bytes as a little-endian uint64."""
    return np.ndarray(
        max(len(data) - 7, 0), "<u8", np.ascontiguousarray(data), strides=(1,)
    )


def build_list_array(
    row_indices: np.ndarray, num_rows: int, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build one list of structs per row from items sorted by ``row_indices``."""
    offsets = np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, build_struct_array(**fields))


def build_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array with the given arrays as its fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each row as a tuple. Intended for rows that each hold a :func:`pack_block` block."""
    for batch in batches:
        for cells in zip(*batch.columns):
            yield tuple(cell.as_py() for cell in cells)


def pack_block(*columns: np.ndarray, level: int = 1) -> bytes:
    """Serialise columns of bytes or 64-bit integers into one compressed block.

    Shuffling a small integer as its own row costs many times its size. A block compresses each
    column by byte plane: the first bytes of all values together, then the second bytes and so on.
    """
    header, planes = [len(columns)], []
    for column in columns:
        if column.dtype == np.uint8:
            header += [len(column), 0]
            planes.append(column)
            continue
        values = np.ascontiguousarray(column, "<i8").view("<u8")
        width = (int(values.max(initial=1)).bit_length() + 7) // 8
        header += [len(column), width]
        planes.extend(values.view(np.uint8).reshape(-1, 8).T[:width])
    parts = [np.array(header, "<i8").tobytes(), *(plane.tobytes() for plane in planes)]
    stream = zstandard.ZstdCompressor(level).compressobj(sum(map(len, parts)))
    flush_mode = (
        zstandard.COMPRESSOBJ_FLUSH_BLOCK
    )  # Lets each part use its own entropy table.
    compressed = [stream.compress(part) + stream.flush(flush_mode) for part in parts]
    return b"".join([*compressed, stream.flush()])


def unpack_block(block: bytes) -> list[np.ndarray]:
    """Deserialise the columns of a block written by :func:`pack_block`."""
    data = np.frombuffer(zstandard.decompress(block), np.uint8)
    offset = 8 + 16 * int(data[:8].view("<i8")[0])
    columns = []
    for length, width in data[8:offset].view("<i8").reshape(-1, 2).tolist():
        planes = data[offset : offset + length * max(width, 1)]
        offset += len(planes)
        if width:
            values = np.zeros((length, 8), np.uint8)
            for byte_index, plane in enumerate(planes.reshape(width, length)):
                values[:, byte_index] = plane
        columns.append(values.view("<i8").ravel() if width else planes)
    return columns
