"""Vectorized word tokenization and helpers for processing a text column in chunks."""

import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col

from rainfare.functions.expressions import quoted
from rainfare.llm.core.arrays import (
    GOLDEN_RATIO_64,
    mix_hashes,
    release_memory,
    iter_row_slices,
    unpack_binary_column,
)

# Approximate number of text bytes that a task converts to arrays at a time.
CHUNK_BYTES = 1024**2
BATCH_BYTES = 4 * CHUNK_BYTES
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

SPACE = ord(" ")
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_translation_table(delimiters: str) -> bytes:
    """Build a translation table that lowercases A-Z and maps ASCII whitespace and ``delimiters`` to spaces."""
    delimiters += string.whitespace
    from_chars = string.ascii_uppercase + delimiters
    to_chars = string.ascii_lowercase + " " * len(delimiters)
    return bytes.maketrans(from_chars.encode(), to_chars.encode())


_WHITESPACE_TABLE = build_translation_table("")
_PUNCTUATION_TABLE = build_translation_table(string.punctuation)

# Approximate words and word endings in scripts written without spaces. These characters all take 3+ bytes in UTF-8.
_UNSPACED_WORD = r"\p{Han}|\p{Katakana}[\p{Katakana}\x{30FC}]*"
_UNSPACED_END = r"[\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}][\p{M}\x{0E30}-\x{0E33}\x{0EB0}-\x{0EB3}\x{0F0B}]+"
_THREE_BYTE_LEAD = 0xE0


def sliding_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each position as a little-endian uint64, zero-padded at the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def translate_texts(texts: pa.Array, table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Append a newline to each text, apply the translation table, and return the bytes and row offsets."""
    data, offsets = unpack_binary_column(
        pc.binary_join_element_wise(texts.cast(pa.binary()).fill_null(b""), b"", b"\n")
    )
    return np.frombuffer(bytearray(data).translate(table), np.uint8), offsets


def replace_unicode_punctuation(data: np.ndarray) -> None:
    """Replace the whitespace and punctuation in U+0080-00BF, U+2000-203F and U+3000-303F with ASCII spaces in place."""
    lead_indices = np.flatnonzero(data[:-2] >= 0xC2)
    two_byte_starts = lead_indices[data[lead_indices] == 0xC2]
    three_byte_starts = lead_indices[
        (data[lead_indices] | 1 == 0xE3) & (data[lead_indices + 1] == 0x80)
    ]
    data[
        np.concatenate(
            [
                two_byte_starts,
                two_byte_starts + 1,
                three_byte_starts,
                three_byte_starts + 1,
                three_byte_starts + 2,
            ]
        )
    ] = SPACE


@dataclass(frozen=True)
class Words:
    """Tokenized texts, stored as byte spans in ``data``. Text ``i`` has the words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, data: np.ndarray, byte_offsets: np.ndarray) -> "Words":
        boundaries = np.flatnonzero(np.diff(data != SPACE, prepend=False, append=False))
        starts = np.ascontiguousarray(boundaries[::2])
        return cls(
            data,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, byte_offsets),
        )

    @classmethod
    def verbatim(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace, lowercasing only A-Z."""
        return cls.between_spaces(*translate_texts(texts, _WHITESPACE_TABLE))

    @classmethod
    def normalized(cls, texts: pa.Array) -> "Words":
        """Apply Unicode lowercasing and tokenize on whitespace and punctuation."""
        data, offsets = translate_texts(pc.utf8_lower(texts), _PUNCTUATION_TABLE)
        replace_unicode_punctuation(data)
        return cls.between_spaces(data, offsets)

    @classmethod
    def segmented(cls, texts: pa.Array) -> "Words":
        """Tokenize like ``normalized``, also splitting scripts without spaces into ideographs, kana runs or syllables."""
        if unpack_binary_column(texts)[0].max(initial=0) >= _THREE_BYTE_LEAD:
            texts = pc.replace_substring_regex(texts, _UNSPACED_WORD, r" \0 ")
            texts = pc.replace_substring_regex(texts, _UNSPACED_END, r"\0 ")
        return cls.normalized(texts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        windows = sliding_uint64_windows(self.data)
        starts, remaining = self.starts, self.lengths
        hashes = mix_hashes(
            (windows[starts] & _PREFIX_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.astype(np.uint64) * GOLDEN_RATIO_64
        )
        active_indices = np.arange(len(starts))
        while len(long_words := np.flatnonzero(remaining > 8)):
            active_indices = active_indices[long_words]
            starts = starts[long_words] + 8
            remaining = remaining[long_words] - 8
            hashes[active_indices] = mix_hashes(
                hashes[active_indices] * GOLDEN_RATIO_64
                + (windows[starts] & _PREFIX_BYTE_MASKS[np.minimum(remaining, 8)])
            )
        return mix_hashes(hashes)


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches with a ``text`` column into chunks of about ``CHUNK_BYTES``."""
    for batch in batches:
        for row_slice in iter_row_slices(
            unpack_binary_column(batch["text"])[1], CHUNK_BYTES
        ):
            yield batch[row_slice]
    release_memory()


def set_default_arrow_batch_bytes() -> None:
    """Limit Arrow batches to ``BATCH_BYTES`` unless the session already configures a limit.

    Spark's default suits narrow rows. With full documents, the JVM and each Python worker would hold several copies of
    a 64 MB batch.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def map_texts(
    func: Callable[[pa.Array], pa.Array], text_column: str, result_type: str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF. It receives chunks of whole texts and returns one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[row_slice])
                for row_slice in iter_row_slices(
                    unpack_binary_column(texts)[1], CHUNK_BYTES
                )
            ]
        )

    set_default_arrow_batch_bytes()
    return arrow_udf(apply, result_type)(col(quoted(text_column)).cast("string"))
