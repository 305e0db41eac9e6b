"""Token ids of a corpus in compact files, in ascending order of document id.

A file is a Parquet table of segments. A segment holds whole documents: their ids and lengths, and all their tokens in
range-coded blocks with a checksum each. Every block can be decoded by itself, and every segment by its own task.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from . import range_coder
from .word_ids import word_ids

_SCHEMA = pa.schema(
    [
        ("part", pa.int32()),
        ("segment", pa.int32()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("tokens", pa.int64()),
        ("blocks", pa.list_(pa.binary())),
        ("checksums", pa.list_(pa.int64())),
    ]
)
_COLUMNS = (
    "part int, segment int, doc_ids array<bigint>, lengths array<bigint>, tokens bigint, "
    "blocks array<binary>, checksums array<bigint>"
)
_BLOCK = 2048  # ids in a block; part of the format
_TOGETHER = 64  # texts encoded at a time


def write(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, segment_ids: int = 1 << 21) -> None:
    """Encode every whole text of ``docs`` (``doc_id``, ``text``), add ``end_id``, and write token files to ``path``.

    A null text counts as empty: its only id is the end. Rows without a document id come first. A segment ends with
    the document that takes it to ``segment_ids``.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_ids(tokenizer_file, blanks_count=True), TaskContext.get().partitionId()
        end = np.array([end_id], "<u4").tobytes()
        doc_ids: list[int | None] = []
        texts: list[bytes] = []
        done = held = 0

        def segment() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4")
            blocks = [ids[k : k + _BLOCK] for k in range(0, len(ids), _BLOCK)]
            row = {
                "part": part,
                "segment": done,
                "doc_ids": doc_ids,
                "lengths": [len(t) // 4 for t in texts],
                "tokens": len(ids),
                "blocks": range_coder.encode(blocks),
                "checksums": [crc32(b) for b in blocks],
            }
            return pa.RecordBatch.from_pylist([row], _SCHEMA)

        for b in batches:
            few = (b.slice(k, _TOGETHER) for k in range(0, b.num_rows, _TOGETHER))
            for doc_id, ids in ((d, i) for x in few for d, i in zip(x.column(0).to_pylist(), encoder.encode_all(x.column(1).to_pylist()), strict=True)):
                doc_ids.append(doc_id)
                texts.append(ids + end)
                held += len(texts[-1]) // 4
                if held >= segment_ids:
                    yield segment()
                    doc_ids, texts, done, held = [], [], done + 1, 0
        if texts:
            yield segment()

    rows = docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), docs["text"])
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(segments, _COLUMNS).write.parquet(path)


def read(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Documents of the token files at ``path``, decoded and checked.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32`` (of its ids as
    little-endian unsigned 32-bit numbers); ``with_ids`` adds the ids.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row in b.to_pylist():
                sizes = [min(_BLOCK, row["tokens"] - k) for k in range(0, row["tokens"], _BLOCK)]
                blocks = [x.astype("<u4") for x in range_coder.decode(row["blocks"], sizes)]
                if [crc32(x) for x in blocks] != row["checksums"]:
                    raise ValueError(f"segment {row['segment']} of part {row['part']} is damaged")
                ids, lengths = np.concatenate(blocks), np.array(row["lengths"])
                starts = np.cumsum(lengths) - lengths
                texts = [ids[s : s + n] for s, n in zip(starts, lengths, strict=True)]
                columns = {
                    "part": pa.array([row["part"]] * len(texts), pa.int32()),
                    "segment": pa.array([row["segment"]] * len(texts), pa.int32()),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "within": pa.array(starts),
                    "n_tokens": pa.array(lengths),
                    "ids_crc32": pa.array([crc32(x) for x in texts], pa.int64()),
                }
                if with_ids:
                    columns["ids"] = pa.array([x.astype("i4") for x in texts], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict(columns)

    files = spark.read.schema(_COLUMNS).parquet(path)
    sizes = files.select("part", "segment", "tokens")
    ahead = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("tokens").alias("tokens"))  # one row for each task that wrote
    parts = parts.select("part", F.coalesce(F.sum("tokens").over(ahead.orderBy("part")), F.lit(0)).alias("before_part"))
    before = F.coalesce(F.sum("tokens").over(ahead.partitionBy("part").orderBy("segment")), F.lit(0))
    offsets = sizes.withColumn("before", before).join(parts, "part").select("part", "segment", (F.col("before") + F.col("before_part")).alias("before"))
    schema = "part int, segment int, doc_id bigint, within bigint, n_tokens bigint, ids_crc32 bigint" + (", ids array<int>" if with_ids else "")
    found = files.mapInArrow(documents, schema).join(offsets, ["part", "segment"])
    return found.select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32", *(["ids"] if with_ids else []))
