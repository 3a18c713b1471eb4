"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rotorcast.config import ship_package, table_path, work_dir

#: Text handled at once in a Python worker, in characters.
SLICE_CHARS = 8_000_000
#: Bytes of letters, digits and everything beyond ASCII, with A-Z in lower case; all others are blanks.
WORD_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def fold(doc_id: Column, n: int) -> Column:
    """Fold 0 to n - 1 of a document, from the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % n


def map_arrow(df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``mapInArrow`` with this package importable in the workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(work, schema)


def letter_words(text: bytes) -> list[bytes]:
    """Maximal runs of letters, digits and characters beyond ASCII in UTF-8 text, with A-Z in lower case."""
    return text.translate(WORD_BYTES).split()


def in_blocks(rows: DataFrame, size: Callable[[Row], int], most: int) -> Iterator[list[Row]]:
    """Bring ``rows`` to the driver in lists whose sizes add up to at most ``most``, or of one row."""
    block, total = [], 0
    for row in rows.toLocalIterator():
        if block and total + size(row) > most:
            yield block
            block, total = [], 0
        block.append(row)
        total += size(row)
    if block:
        yield block


def text_slices(batch: pa.RecordBatch, column: str = "text", chars: int = SLICE_CHARS) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut a batch into slices of bounded text size; NULL texts become empty.

    Binary columns give ``bytes``.

    A batch holds a fixed number of rows, and rows may be long; slices keep the
    Python objects alive at one time within ``chars`` plus one text.
    """
    texts = batch.column(column)
    empty = b"" if pa.types.is_binary(texts.type) else ""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_pylist()
    start = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > chars:
            yield batch.slice(start, i - start), [t or empty for t in texts.slice(start, i - start).to_pylist()]
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield batch.slice(start), [t or empty for t in texts.slice(start).to_pylist()]


def judge_texts(docs: DataFrame, judge: Callable[[list[str]], list[pa.Array]], schema: str, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``carry`` of ``docs`` and those that ``judge`` makes from the texts.

    ``judge`` gets lists of whole texts (NULL as empty) and returns an array for
    each column of ``schema``.
    """
    rows = docs.select(*carry, F.col("text").alias("_text"))
    names = [part.split()[0] for part in schema.split(", ")]
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[: len(carry)])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch, "_text"):
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *judge(texts)], [*carry, *names])

    return map_arrow(rows, work, f"{kept}, {schema}")


def stored(df: DataFrame, job: str, codec: str = "snappy") -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    The copy survives lost executors, and later steps do not repeat the work.
    """
    spark = df.sparkSession
    path = work_dir(spark, job)
    df.write.parquet(path, compression=codec)
    return spark.read.schema(df.schema).parquet(path)
