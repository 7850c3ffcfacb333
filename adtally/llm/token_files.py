"""Token ids of a corpus as flat binary files that training jobs can memory-map.

A dataset is a folder of shards. Each shard has three little-endian files: the token ids as unsigned
16-bit integers (32-bit for vocabularies over 65,536), the 64-bit positions where its documents start
and the last one ends, and the 64-bit document ids. Shards hold documents in ascending ``doc_id``
order; a shard's base, the number of ids in all shards before it, is a prefix sum over the shards.

Null texts count as empty and hold only the end id. Null ids come first and are stored as the
smallest 64-bit integer. Rows that repeat an id are kept, ordered by text.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from adtally.llm.tokens import encoder

NO_ID = np.iinfo(np.int64).min
SHARD_COLUMNS = "shard int, path string, dtype string, n_docs bigint, n_tokens bigint"
DOCS_PER_BATCH = 10_000


def _file_system(uri: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, spaces_kept: bool) -> DataFrame:
    """Write the shards below ``folder`` (a path or URI that all executors share) and return their list.

    A retried task writes files of a new name, and the list names only those of finished tasks.
    """

    def write_shard(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer, spaces_kept)
        shard = TaskContext.get().partitionId()
        files, root = _file_system(folder)
        path = f"{root}/{shard:06d}-{uuid.uuid4().hex[:8]}"
        files.create_dir(root, recursive=True)
        lengths, ids = [], []
        end = np.array([end_id], encode.dtype).tobytes()
        with files.open_output_stream(f"{path}.tokens") as out:
            for batch in batches:
                for text in batch["text"]:
                    tokens = encode.ids(text)
                    out.write(tokens.tobytes() + end)
                    lengths.append(len(tokens) + 1)
                ids.append(batch["doc_id"].astype("Int64").fillna(NO_ID).to_numpy(np.int64))
        if not lengths:
            files.delete_file(f"{path}.tokens")
            return
        offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]).astype("<i8")
        for kind, values in (("offsets", offsets), ("ids", np.concatenate(ids).astype("<i8"))):
            with files.open_output_stream(f"{path}.{kind}") as out:
                out.write(values.tobytes())
        name = f"{folder}/{path.rsplit('/', 1)[1]}"
        yield pd.DataFrame([[shard, name, encode.dtype.str, len(lengths), int(offsets[-1])]],
                           columns=["shard", "path", "dtype", "n_docs", "n_tokens"])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    shards = ordered.mapInPandas(write_shard, SHARD_COLUMNS)
    shards.write.parquet(f"{folder}/shards")
    return docs.sparkSession.read.schema(shards.schema).parquet(f"{folder}/shards")


def _values(path: str, dtype: str) -> np.ndarray:
    """A file's values: memory-mapped where it is a local file, else read whole."""
    files, name = _file_system(path)
    if files.type_name == "local":
        return np.memmap(name, dtype, "r")
    with files.open_input_file(name) as file:
        return np.frombuffer(file.read(), dtype)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document, from the files alone: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it; the checksum covers the ids as
    little-endian unsigned 32-bit integers.
    """
    shards = spark.read.parquet(f"{folder}/shards").orderBy("shard").collect()  # one row per written file
    bases = accumulate((row.n_tokens for row in shards), initial=0)
    based = [(row.path, row.dtype, base) for row, base in zip(shards, bases)]

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, dtype, base in batch.itertuples(index=False):
                tokens = _values(f"{path}.tokens", dtype)
                offsets, ids = _values(f"{path}.offsets", "<i8"), _values(f"{path}.ids", "<i8")
                for at in range(0, len(ids), DOCS_PER_BATCH):
                    bounds = np.array(offsets[at : at + DOCS_PER_BATCH + 1])
                    doc_ids = pd.Series(np.array(ids[at : at + DOCS_PER_BATCH]), dtype="Int64")
                    yield pd.DataFrame({
                        "doc_id": doc_ids.mask(doc_ids == NO_ID),
                        "start": base + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids_crc32": [zlib.crc32(tokens[a:b].astype("<u4")) for a, b in zip(bounds, bounds[1:])],
                    })

    files = spark.createDataFrame(based, "path string, dtype string, base bigint")
    return files.repartition(max(1, len(based))).mapInPandas(
        documents, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    )
