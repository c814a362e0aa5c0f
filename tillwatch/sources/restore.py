"""Rebuild landing files from the stored raw rows of past deliveries so those days can be replayed."""

from urllib.parse import unquote

from pyspark.sql import DataFrame

from tillwatch.functions import to_columns
from tillwatch.sources.files import FileEntry, FileSystemClient
from tillwatch.sources.landing import TRANSACTION_FEED, Feed

# Larger deliveries are restored as a directory of part files to spread the write across tasks.
ROWS_PER_CHUNK = 500_000


def restore_feed(
    raw: DataFrame, feed: Feed, landing_root: str, rows_per_piece: int = ROWS_PER_CHUNK
) -> None:
    """Write one delivery per ``file_name`` in ``raw`` to the feed's subdirectory, leaving rows unchanged.

    Transaction files are written as text and sheets as Parquet. The subdirectory is created
    atomically and must not already exist.
    """
    fs = FileSystemClient(raw.sparkSession)
    staging_dir = fs.draft_in(landing_root)
    if feed is TRANSACTION_FEED:
        lines_df = _repartition_into_chunks(
            _with_header_lines(raw), "line_no", rows_per_piece
        )
        sorted_df = lines_df.sortWithinPartitions(
            "file_name", "piece", "is_data", "line_no"
        )
        writer = sorted_df.select("file_name", "piece", "line").write.format("text")
    else:
        writer = _repartition_into_chunks(raw, "row_no", rows_per_piece).write.format(
            "parquet"
        )
    writer.partitionBy("file_name", "piece").save(f"{staging_dir}/pieces")

    fs.make_folder(f"{staging_dir}/named")
    for delivery_dir in fs.data_entries(f"{staging_dir}/pieces"):
        target = f"{staging_dir}/named/{_parse_partition_value(delivery_dir)}"
        chunk_dirs = fs.data_entries(delivery_dir.path)
        for chunk_dir in chunk_dirs:
            [part_file] = fs.data_entries(chunk_dir.path)
            chunk_index = int(_parse_partition_value(chunk_dir))
            fs.move(
                part_file.path,
                target if len(chunk_dirs) == 1 else f"{target}/part-{chunk_index:019d}",
            )
    fs.move(f"{staging_dir}/named", f"{landing_root}/{feed.kind}")


def _with_header_lines(lines_df: DataFrame) -> DataFrame:
    """Add an empty header line to files stored without one, because readers skip the first line."""
    files_df = lines_df.groupBy("file_name").agg(
        *to_columns("any(line_no = 1) AS has_header")
    )
    empty_headers_df = files_df.filter("NOT has_header").selectExpr(
        "file_name", "1L AS line_no", "'' AS line"
    )
    return lines_df.unionByName(empty_headers_df).selectExpr(
        "*", "line_no <> 1 AS is_data"
    )


def _repartition_into_chunks(
    df: DataFrame, position_column: str, rows_per_piece: int
) -> DataFrame:
    chunked_df = df.selectExpr(
        "*", f"greatest({position_column} - 1, 0) DIV {rows_per_piece} AS piece"
    )
    return chunked_df.repartition("file_name", "piece")


def _parse_partition_value(entry: FileEntry) -> str:
    return unquote(entry.name.partition("=")[2])
