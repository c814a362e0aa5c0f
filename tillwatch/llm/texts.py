"""Process a text column in blocks, represented as flat arrays of bytes and words.

A block holds a few megabytes of complete texts, or a single longer text, which bounds memory use per task.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillwatch.llm.arrays import sizes_to_offsets, run_starts

BLOCK_BYTES = 1 << 20
SPACE = 0x20
WHITESPACE = b"\x20\x09\x0a\x0b\x0c\x0d"

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20

ArrowMapFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
# Takes a block of texts and returns one array per output column.
BlockFunction = Callable[[pa.Array], Sequence[np.ndarray | pa.Array]]


def map_blocks(
    df: DataFrame,
    func: ArrowMapFunction,
    schema: StructType | str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Run ``mapInArrow`` over batches containing about ``block_bytes`` of ``text`` each.

    Unless the session already sets a limit, this lowers the size of the Arrow batches Spark sends to Python,
    because a task holds several copies of each batch outside the JVM heap.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
            for start, end in pairwise(
                [*run_starts(offsets // block_bytes), len(batch)]
            ):
                yield batch.slice(start, end - start)

    return df.mapInArrow(lambda batches: func(split_batches(batches)), schema)


def map_texts(
    df: DataFrame,
    output_ddl: str,
    create_mapper: Callable[[], BlockFunction],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Replace the binary ``text`` column with the columns in ``output_ddl``, without a shuffle.

    Each task calls ``create_mapper`` once, then applies the returned function to each block.
    """
    passthrough_schema = df.drop("text").schema
    result_schema = StructType.fromDDL(output_ddl)
    passthrough_cols = passthrough_schema.names
    output_cols = passthrough_schema.names + result_schema.names
    arrow_types = [to_arrow_type(field.dataType) for field in result_schema]

    def process_blocks(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mapper = create_mapper()
        for block in blocks:
            results = (
                pa.array(values).cast(dtype)
                for values, dtype in zip(
                    mapper(block["text"]), arrow_types, strict=True
                )
            )
            yield pa.record_batch(
                [*block.select(passthrough_cols).columns, *results], output_cols
            )

    return map_blocks(
        df,
        process_blocks,
        StructType(passthrough_schema.fields + result_schema.fields),
        block_bytes,
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying the text data. This is the inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def map_distinct(
    strings: pa.Array, func: Callable[[bytes], int], dtype: type
) -> np.ndarray:
    """Map ``func`` over the strings, calling it only once per distinct value."""
    encoded = strings.dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(map(func, distinct), dtype, len(distinct)).take(
        encoded.indices.to_numpy()
    )


class Words(NamedTuple):
    """The words in a block of texts, with A-Z lowercased."""

    spaced: np.ndarray  # concatenated words, each followed by one space
    word_bounds: (
        np.ndarray
    )  # byte offsets of each word in ``spaced``, including its trailing space
    text_bounds: np.ndarray  # offsets of each text, measured in words

    def strings(self) -> pa.Array:
        return unflatten_bytes(self.spaced, self.word_bounds)


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> Words:
    """Split texts into words on any byte in ``separators``, lowercasing A-Z."""
    data, offsets = flatten_bytes(texts)
    translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
    data = np.frombuffer(
        np.insert(data, offsets[1:], SPACE).tobytes().translate(translation_table),
        np.uint8,
    )
    keep_mask = data != SPACE
    boundaries = np.flatnonzero(np.diff(keep_mask, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    keep_mask[ends] = True
    return Words(
        data[keep_mask],
        sizes_to_offsets(ends - starts + 1),
        np.searchsorted(starts, offsets + np.arange(len(offsets))),
    )


def pad_sequences(
    tokens: np.ndarray, offsets: np.ndarray, context_size: int, pad_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text for a language model, with ``context_size`` padding tokens before it and one after.

    Returns the padded stream and a mask of the windows of ``context_size`` + 1 tokens that lie within a
    single padded text: one window per token, plus one for the end of the text.
    """
    pad_positions = np.concatenate([np.repeat(offsets[:-1], context_size), offsets[1:]])
    padded = np.insert(tokens, pad_positions, pad_id)
    inner_boundaries = offsets[1:-1] + np.arange(1, len(offsets) - 1) * (
        context_size + 1
    )
    is_valid_window = np.ones(len(padded) - context_size, bool)
    is_valid_window[inner_boundaries[:, None] - np.arange(1, context_size + 1)] = False
    return padded, is_valid_window
