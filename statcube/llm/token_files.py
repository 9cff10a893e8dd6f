"""Token ids as flat binary files that training jobs map into memory.

A corpus folder holds shards. Each shard is three files of little-endian numbers:

- ``<shard>.ids``: the token ids of its documents one after another, as unsigned
  integers of 2 bytes, or of 4 if the vocabulary has more than 65,536 ids;
- ``<shard>.offsets``: a signed 64-bit integer for each document, where it begins
  in the shard, and one more for the end;
- ``<shard>.docs``: the documents' 64-bit ids (the smallest number stands for null).

``manifest`` is a Parquet table with a row for each shard: its place in the order,
name, documents and tokens. A running sum of the tokens gives each shard's place in
the corpus, so no task needs to know what others wrote. A repeated task writes files
of a new name, and the manifest names only those of the attempt that counted.
"""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statcube.llm.corpus import read
from statcube.llm.tokenizing import read_tokenizer, text_encoder, tokenizer_path
from statcube.session import run_dir

END_ID = 1
NO_ID = np.iinfo("<i8").min
MANIFEST = "place int, shard string, width int, n_docs long, n_tokens long"


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = END_ID,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every whole text, append ``end_id`` and write the ids in ascending order of id.

    Null ids come first; rows of one id follow in the order of their texts. A null
    or empty text gives the end id alone. Other columns of ``docs`` are not read. An
    empty table gives an empty manifest. ``folder`` must be new, and reachable from
    all executors.
    """
    definition = read_tokenizer(tokenizer_file)
    width = 2 if max(_ids(definition), end_id) < 2 ** 16 else 4
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(lambda batches: _write_shard(batches, definition, folder, width, end_id), MANIFEST)
     .write.parquet(f"{folder}/manifest"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of a corpus folder: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids_crc32`` (of its ids as little-endian 32-bit integers)."""
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    shards = manifest.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    return (shards.repartition(max(1, manifest.count()))
            .mapInArrow(lambda batches: _read_shards(batches, folder),
                        "doc_id long, start long, n_tokens long, ids_crc32 long"))


def _ids(definition: str) -> int:
    """The largest id of the vocabulary."""
    found = json.loads(definition)
    return max([*found["model"]["vocab"].values(), *(t["id"] for t in found.get("added_tokens", []))])


def _short(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}H", *ids)


def _long(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _write_shard(batches: Iterator[pa.RecordBatch], definition: str, folder: str, width: int,
                 end_id: int) -> Iterator[pa.RecordBatch]:
    from pyarrow import fs

    place = TaskContext.get().partitionId()
    shard = f"{place:06d}-{uuid.uuid4().hex}"
    files, root = fs.FileSystem.from_uri(folder)
    convert = _short if width == 2 else _long
    encode, end = text_encoder(definition, convert), convert([end_id])
    doc_ids, ends = [], [0]
    out = None
    for batch in batches:
        if out is None:
            files.create_dir(root, recursive=True)
            out = files.open_output_stream(f"{root}/{shard}.ids")
        doc_ids += batch.column("doc_id").fill_null(int(NO_ID)).to_pylist()
        for pieces in encode(batch.column("text").to_pylist()):
            ends.append(ends[-1] + out.write(b"".join(pieces) + end) // width)
    if out is None:
        return
    out.close()
    for kind, numbers in (("offsets", ends), ("docs", doc_ids)):
        with files.open_output_stream(f"{root}/{shard}.{kind}") as file:
            file.write(np.array(numbers, "<i8").tobytes())
    yield pa.RecordBatch.from_pydict(
        {"place": pa.array([place], pa.int32()), "shard": [shard], "width": pa.array([width], pa.int32()),
         "n_docs": [len(doc_ids)], "n_tokens": [ends[-1]]})


def _mapped(folder: str, name: str, dtype: str) -> np.ndarray:
    """A file's numbers: mapped into memory if it is on a mounted file system, else read."""
    from pyarrow import fs

    files, root = fs.FileSystem.from_uri(folder)
    path = f"{root}/{name}"
    source = pa.memory_map(path) if files.type_name == "local" else files.open_input_file(path)
    return np.frombuffer(source.read_buffer(), dtype)


def _read_shards(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        ids = _mapped(folder, f"{row['shard']}.ids", f"<u{row['width']}")
        ends = _mapped(folder, f"{row['shard']}.offsets", "<i8")
        doc_ids = _mapped(folder, f"{row['shard']}.docs", "<i8")
        sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(ends[:-1], ends[1:])]
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc_ids, pa.int64(), mask=doc_ids == NO_ID), pa.array(row["base"] + ends[:-1], pa.int64()),
             pa.array(np.diff(ends), pa.int64()), pa.array(sums, pa.int64())],
            ["doc_id", "start", "n_tokens", "ids_crc32"])


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files (lower-case vocabulary of 49,408 tokens) and read them back."""
    corpus = run_dir(spark, "token_files")
    write_token_files(read(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"), corpus)
    return read_token_files(spark, corpus)
