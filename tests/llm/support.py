"""Synthetic edge-case texts and helpers for building small test DataFrames."""

import random
import re
import string

import pyarrow.parquet as pq

from tillwatch.session import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "a",
    "Two Words",
    "one two three",
    "one  two\tTHREE\n",
    "It's 12,345.67 -- they'll've gone!!!   Haven't\n\n they?  ",
    "ÉCOLE école İstanbul straße no\u00a0break wide\u3000space next\u0085line",
    "日本語のテキスト、そして中文。 🙂👩‍👩‍👧 e\u0301 \U0010ffff \x00\x1c\x7f",
    "1234 5678 !!! ???",
    "before <|endoftext|> after<|endoftext|><|endoftext|>  <|endoftext|> <s> </s> <unk> <0x41>",
    "one two three",
]


def lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def generate_text(
    seed: int, num_words: int, syllables: str = "ka to mi ra su ne lo"
) -> str:
    """Generate a text of ``num_words`` random words built from ``syllables``."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(spark, texts, partitions: int = 3):
    """Create a DataFrame of texts, using each text's index as its ``doc_id``."""
    return create_small_df(
        spark, enumerate(texts), "doc_id bigint, text string"
    ).repartition(partitions)


def collect_sorted_by_id(df) -> list:
    return sorted(df.collect(), key=lambda row: row[0])


def read_sorted_records(data_dir: str, table: str) -> list[dict]:
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    return sorted(rows, key=lambda row: next(iter(row.values())))


def min_connected_nodes(num_nodes: int, edges) -> list[int]:
    """For each node in ``range(num_nodes)``, return the smallest node in its connected component."""
    parents = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return [find_root(node) for node in range(num_nodes)]
