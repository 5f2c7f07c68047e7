"""Words and word shingles as 64-bit hashes, computed for many texts at once inside a task."""

from collections.abc import Iterable, Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripmill.llm.arrays import GOLDEN_GAMMA, Ragged, run_starts, mix64

WHITESPACE = b" \t\n\x0b\x0c\r"

# Working arrays take some dozen times the text, so texts are handled about this much at a time.
CHUNK_BYTES = 1 << 19

_LONG_WORD_BYTES = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """Where the words of several texts lie in `data`. Text `i` starts at word `bounds[i]`."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> Ragged:
        return Ragged(hash_spans(self.data, self.starts, self.lengths), self.bounds)


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Only `doc_id` and `text`, of the documents that have an id."""
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    return texts.filter("doc_id IS NOT NULL")


def chunk_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows into pieces with about `CHUNK_BYTES` of `text`."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        cuts = np.flatnonzero(run_starts(np.cumsum(sizes) // CHUNK_BYTES)).tolist()
        for start, end in zip(cuts, [*cuts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """The bytes of each text. A null has none."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """For each position, the eight bytes from there on as a little-endian number."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> WordSpans:
    """Find the runs of bytes between separators, with A to Z in lower case."""
    parts = to_utf8_bytes(texts)
    table = bytes.maketrans(separators, b" " * len(separators)).lower()
    data = b" ".join([b"", *parts, b""]).translate(table)
    blank = np.frombuffer(data, np.uint8) == ord(" ")
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts = edges[::2].copy()
    offsets = np.cumsum([0, *(len(part) + 1 for part in parts)])
    return WordSpans(
        data, starts, edges[1::2] - starts, np.searchsorted(starts, offsets)
    )


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A hash of all the bytes of each span."""
    octets = sliding_uint64_view(data)
    head = octets[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(head + lengths.astype(np.uint64) * GOLDEN_GAMMA)
    longer = np.flatnonzero(lengths > 8)
    for done in range(8, _LONG_WORD_BYTES, 8):
        left = lengths[longer] - done
        part = octets[starts[longer] + done] & _LOW_BYTE_MASKS[np.minimum(left, 8)]
        hashes[longer] = mix64(hashes[longer] ^ part)
        longer = longer[left > 8]
    for index in longer:
        span = data[starts[index] : starts[index] + lengths[index]]
        hashes[index] = int.from_bytes(blake2b(span, digest_size=8).digest())
    return hashes


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of `width` consecutive hashes."""
    count = max(len(hashes) - width + 1, 0)
    runs = hashes[:count].copy()
    for step in range(1, width):
        runs *= GOLDEN_GAMMA
        runs += hashes[step : step + count]
    return mix64(runs)


def shingles(texts: pa.Array, width: int) -> Ragged:
    """Each text's runs of `width` words, in order. A shorter text is one shingle, an empty none."""
    words = split_words(texts).hashes()
    sizes = words.sizes()
    counts = np.maximum(sizes - width + 1, sizes > 0)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    runs = hash_ngrams(np.append(words.values, np.zeros(width, np.uint64)), width)
    for size in np.unique(sizes[(sizes > 0) & (sizes < width)]):
        firsts = words.bounds[:-1][sizes == size]
        short = words.values[firsts[:, None] + np.arange(size)]
        runs[firsts] = hash_ngrams(short.ravel(), size)[::size]
    places = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], counts)
    return Ragged(runs[places], bounds)
