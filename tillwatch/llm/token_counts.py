"""Count byte-level BPE tokens without materializing them.

Each text is split into words by the pre-tokenizer regex. A word's bytes form a linked list, and a min-heap
yields the lowest-ranked adjacent pair until no merges remain. The token count is bytes minus merges.
The job needs no shuffle: each task keeps word counts in a bounded LRU cache.
"""

import json
import re
from collections.abc import Mapping, Sequence
from functools import cache, lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Regex, decoders

from tillwatch.llm.arrays import run_starts, slice_sums
from tillwatch.llm.columns import (
    KeepColumns,
    ColumnOrName,
    pack_columns,
    unpack_columns,
    to_utf8_bytes,
)
from tillwatch.llm.texts import (
    SPACE,
    WHITESPACE,
    BlockFunction,
    unflatten_bytes,
    flatten_bytes,
    map_texts,
    map_distinct,
)
from tillwatch.sources.files import FileSystemClient

# The byte-level pre-tokenizer regex, and its character classes for letters, numbers and whitespace.
_WORD_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_CHARACTER_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}

# The UTF-8 lead bytes of all Unicode whitespace characters.
_WHITESPACE_LEAD_BYTES = WHITESPACE + b"\xc2\xe1\xe2\xe3"
_WORD_CACHE_SIZE = 400_000

# Merge table: merges[left symbol][right symbol] = (rank, merged symbol).
# Symbols 0 to 255 are the raw bytes.
Merges = Sequence[Mapping[int, tuple[int, int]]]


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    text: ColumnOrName = "text",
    keep: KeepColumns = ("doc_id",),
) -> DataFrame:
    """Compute ``n_bytes`` and ``n_tokens`` for each text, using the byte-level BPE in a ``tokenizer.json`` file.

    No tokens are added and nothing is truncated. A special token in the text counts as one token.
    Pairs of equal rank merge leftmost first, and duplicate rows are each counted.
    A null or empty text has zero tokens. A word of n bytes takes O(n log n) time, however long it is.
    Empty input returns no rows. Other columns are ignored, and an output column replaces a ``keep``
    column of the same name.
    """
    spark = docs.sparkSession
    tokenizer = spark.sparkContext.broadcast(
        read_tokenizer(FileSystemClient(spark).read_bytes(tokenizer_path))
    )
    pattern = word_pattern()

    def make_block_function() -> BlockFunction:
        merges, special_tokens = tokenizer.value
        find_words = re.compile(pattern).findall
        split_on_special_tokens = re.compile(
            "|".join(map(re.escape, special_tokens)) or "(?!)"
        ).split
        is_word_start = ~np.isin(
            np.arange(256),
            [*_WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in special_tokens)],
        )

        @lru_cache(_WORD_CACHE_SIZE)
        def count_word_tokens(word: str) -> int:
            return count_bpe_tokens(word.encode(), merges)

        def count_segment_tokens(segment: bytes) -> int:
            parts = split_on_special_tokens(segment.decode(errors="replace"))
            n_tokens = len(parts) - 1
            for part in parts:
                n_tokens += sum(map(count_word_tokens, find_words(part)))
            return n_tokens

        def process_block(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            data, offsets = flatten_bytes(texts)
            split_points = _find_safe_split_points(data, offsets, is_word_start)
            counts = map_distinct(
                unflatten_bytes(data, split_points), count_segment_tokens, np.int64
            )
            return np.diff(offsets), slice_sums(
                counts, np.searchsorted(split_points, offsets)
            )

        return process_block

    texts = pack_columns(docs, keep, text=to_utf8_bytes(text))
    return unpack_columns(
        map_texts(
            texts,
            "n_bytes bigint, n_tokens bigint",
            make_block_function,
            block_bytes=8 << 20,
        )
    )


@cache
def word_pattern() -> str:
    """Build the word regex, expanding its character classes from the ``tokenizers`` package's Unicode tables.

    Every Unicode version adds letters, so any other tables would split some texts differently.
    """
    characters = (
        np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )

    def expand_to_ranges(char_class: str) -> str:
        members = decoders.Replace(Regex(f"[^{char_class}]+"), "").decode([characters])
        starts = run_starts(
            np.frombuffer(members.encode("utf-32-le"), "<u4") - np.arange(len(members))
        )
        return "".join(
            f"{members[start]}-{members[end - 1]}"
            for start, end in pairwise([*starts, len(members)])
        )

    return _WORD_PATTERN.format(
        **{
            name: expand_to_ranges(char_class)
            for name, char_class in _CHARACTER_CLASSES.items()
        }
    )


def _find_safe_split_points(
    data: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
) -> np.ndarray:
    """Find context-independent word boundaries: text boundaries, and spaces followed by an ``is_word_start`` byte.

    The segments between them repeat often, so the regex only needs to run on the distinct ones.
    """
    is_split_point = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == SPACE)
    is_split_point[spaces[is_word_start[data[spaces + 1]]]] = True
    is_split_point[offsets] = True
    return np.flatnonzero(is_split_point)


def count_bpe_tokens(word: bytes, merges: Merges) -> int:
    """Count the tokens in ``word`` after applying all merges. Pairs of equal rank merge leftmost first."""
    n_tokens = n_bytes = len(word)
    # None marks a symbol removed by a merge, and also the end of the list.
    symbols = [*word, None]
    next_pos = list(range(1, n_bytes + 2))
    prev_pos = list(range(-1, n_bytes))
    heap = [
        (merge, pos)
        for pos, (left, right) in enumerate(pairwise(word))
        if (merge := merges[left].get(right))
    ]
    heapify(heap)
    while heap:
        merge, pos = heappop(heap)
        left, right_pos = symbols[pos], next_pos[pos]
        if left is None or merges[left].get(symbols[right_pos]) != merge:
            continue
        symbols[pos] = merged = merge[1]
        symbols[right_pos] = None
        next_pos[pos] = successor_pos = next_pos[right_pos]
        prev_pos[successor_pos] = pos
        n_tokens -= 1
        if merge := merges[merged].get(symbols[successor_pos]):
            heappush(heap, (merge, pos))
        if pos and (merge := merges[symbols[prev_pos[pos]]].get(merged)):
            heappush(heap, (merge, prev_pos[pos]))
    return n_tokens


def read_tokenizer(content: bytes) -> tuple[Merges, list[str]]:
    """Parse a ``tokenizer.json`` file into its merge table and special tokens (longest first).

    Raises ``ValueError`` for unsupported configurations, which would produce incorrect counts.
    """
    config = json.loads(content)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
        *(" " in token["content"] for token in added_tokens),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE tokenizers can be counted")

    symbol_ids = {character: byte for byte, character in enumerate(_byte_characters())}
    pairs = [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]
    for left, right in pairs:
        for symbol in (left, right, left + right):
            symbol_ids.setdefault(symbol, len(symbol_ids))
    merges = [{} for _ in symbol_ids]
    for rank, (left, right) in enumerate(pairs):
        merges[symbol_ids[left]][symbol_ids[right]] = (rank, symbol_ids[left + right])
    return merges, sorted(
        (token["content"] for token in added_tokens), key=len, reverse=True
    )


def _byte_characters() -> list[str]:
    """Return the byte-to-Unicode mapping: visible bytes map to themselves, the rest to U+0100 and up."""
    placeholders = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != SPACE else next(placeholders)
        for byte in range(256)
    ]
