"""Store a training corpus as a single sequence of token ids in bit-packed shard files.

``shards/`` contains the files (see :mod:`fleetglass.llm.packed_shards`), and the Parquet table
``manifest/`` records each shard's start offset. Every task attempt writes to unique file names, and
only attempts that Spark commits are added to the manifest, so orphaned files from a lost executor
are never read. Tasks access the folder through Arrow filesystems: a shared mount, HDFS, S3 or GCS.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, xxhash64
from tokenizers import Tokenizer

from fleetglass.llm.batches import list_array, cache_per_worker, use_small_batches
from fleetglass.llm.documents import text_or_empty
from fleetglass.llm.packed_shards import Shard, required_bits, write_shard
from fleetglass.llm.word_encoder import text_encoder
from fleetglass.schemas import BIGINT, columns
from fleetglass.session import get_shuffle_partitions, create_small_dataframe
from fleetglass.sources import files
from fleetglass.sources.scratch import materialize

Batches = Iterator[pa.RecordBatch]
Document = tuple[int | None, np.ndarray]

_SHARD_COUNTS = (
    "part",
    "start",
    "n_tokens",
    "n_documents",
    "first_doc_id",
    "last_doc_id",
)
_IDS_PER_READ = 2**19


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _group_into_shards(
    documents: Iterable[Document], shard_ids: int
) -> Iterator[list[Document]]:
    buffer, n_tokens = [], 0
    for document in documents:
        buffer.append(document)
        n_tokens += len(document[1])
        if n_tokens >= shard_ids:
            yield buffer
            buffer, n_tokens = [], 0
    if buffer:
        yield buffer


def _read_document_batches(
    shard: Shard, shard_start: int, start_idx: int, end_idx: int
) -> Batches:
    """Yield a shard's documents at indices ``[start_idx, end_idx)``, a few blocks per batch."""
    while start_idx < end_idx:
        limit_idx = np.searchsorted(
            shard.offsets, shard.offsets[start_idx] + _IDS_PER_READ
        )
        batch_end = min(int(limit_idx), end_idx)
        offsets = shard.offsets[start_idx : batch_end + 1]
        token_ids = shard.read(int(offsets[0]), int(offsets[-1])).view(np.int32)
        yield pa.record_batch(
            {
                "doc_id": pa.array(shard.doc_ids[start_idx:batch_end], pa.int64()),
                "start": offsets[:-1] + shard_start,
                "token_ids": list_array(token_ids, np.diff(offsets)),
            }
        )
        start_idx = batch_end


class TokenStore:
    """Reader and writer for a corpus's packed token ids. All executors need access to the folder."""

    def __init__(self, spark: SparkSession, folder: str):
        fs, shards_path = files.get_filesystem_and_path(
            spark, files.join(folder, "shards")
        )
        self._spark = spark
        self._shards = fs.makeQualified(shards_path).toUri().toASCIIString()
        self._manifest = files.join(folder, "manifest")

    def write(
        self,
        docs: DataFrame,
        tokenizer_file: str | Path,
        end_id: int,
        by_word: bool = False,
        shard_ids: int = 2**22,
        block_ids: int = 4096,
    ) -> None:
        """Tokenize each text in full, append ``end_id``, and write the tokens in ``doc_id`` order.

        A null or empty text is stored as just ``end_id``. Null document ids sort first; rows with
        duplicate ids are all stored, ordered by text hash. Special token strings in the input are
        encoded as ordinary text. A shard is closed after the document that brings it to at least
        ``shard_ids`` tokens. The store is write-once, and empty input produces an empty store.
        Other columns are ignored.

        ``by_word`` encodes each distinct word once, which is many times faster. It is only correct
        for tokenizers that split on whitespace and discard it.
        """
        if files.is_complete(self._spark, self._manifest):
            raise FileExistsError(self._manifest)
        tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
        bit_width = required_bits(
            max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
        )
        get_encoder = cache_per_worker(
            self._spark, text_encoder, tokenizer_json, by_word
        )
        shards_uri = self._shards
        end_token = np.array([end_id], np.int32)

        def write_partition(batches: Batches) -> Batches:
            encode, (fs, path) = get_encoder(), _resolve_filesystem(shards_uri)
            partition_id = TaskContext.get().partitionId()
            offset = 0
            documents = (
                (doc_id, np.concatenate([token_ids, end_token]))
                for batch in batches
                for doc_id, token_ids in zip(
                    batch["doc_id"].to_pylist(), encode(batch["text"])
                )
            )
            fs.create_dir(path)
            for shard_docs in _group_into_shards(documents, shard_ids):
                doc_ids, token_ids = zip(*shard_docs)
                name = f"{partition_id:06}-{offset:012}-{uuid.uuid4().hex}.bin"
                n_tokens = sum(map(len, token_ids))
                with fs.open_output_stream(f"{path}/{name}") as file:
                    write_shard(file, doc_ids, token_ids, bit_width, block_ids)
                metadata = (
                    partition_id,
                    offset,
                    n_tokens,
                    len(token_ids),
                    doc_ids[0],
                    doc_ids[-1],
                )
                arrays = [
                    pa.array([name]),
                    *(pa.array([n], pa.int64()) for n in metadata),
                ]
                yield pa.record_batch(arrays, ["file", *_SHARD_COUNTS])
                offset += n_tokens

        use_small_batches(self._spark)
        sort_keys = col("doc_id"), xxhash64("text")
        texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
        sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        schema = ", ".join(["file string", *(f"{name} long" for name in _SHARD_COUNTS)])
        self._publish(
            materialize(sorted_texts.mapInArrow(write_partition, schema), "shards")
        )

    def _publish(self, shards: DataFrame) -> None:
        """Convert partition-local shard offsets to global offsets and write the manifest."""
        partition_sizes = sorted(
            shards.groupBy("part").agg(F.sum("n_tokens")).collect()
        )
        offsets = zip(
            (part for part, _ in partition_sizes),
            accumulate((n for _, n in partition_sizes), initial=0),
        )
        # Safe to broadcast: one row per shuffle partition, regardless of corpus size.
        offsets_df = broadcast(
            create_small_dataframe(
                self._spark, offsets, columns(part=BIGINT, before=BIGINT)
            )
        )
        manifest = shards.join(offsets_df, "part").withColumn(
            "start", col("before") + col("start")
        )
        manifest.drop("part", "before").write.parquet(self._manifest)

    def manifest(self) -> DataFrame:
        """Return each shard's ``file``, ``start`` offset, counts, and first and last document id."""
        return self._spark.read.parquet(self._manifest)

    def read(self, doc_ids: range | None = None) -> DataFrame:
        """Read each document's ``doc_id``, ``token_ids`` and ``start`` (its global token offset).

        If a ``doc_ids`` range is given, only files and blocks containing those documents are read.
        """
        shards, shards_uri = self.manifest(), self._shards
        if doc_ids is not None:
            if doc_ids.step != 1:
                raise ValueError("the range of document ids must have no gaps")
            starts_before_stop = coalesce(col("first_doc_id") < doc_ids.stop, lit(True))
            shards = shards.filter(
                starts_before_stop & (col("last_doc_id") >= doc_ids.start)
            )

        def is_requested(doc_id: int | None) -> bool:
            return doc_ids is None or (doc_id is not None and doc_id in doc_ids)

        def read_shards(batches: Batches) -> Batches:
            fs, path = _resolve_filesystem(shards_uri)
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with fs.open_input_file(f"{path}/{entry['file']}") as file:
                    shard = Shard(file)
                    if indices := [
                        k
                        for k, doc_id in enumerate(shard.doc_ids)
                        if is_requested(doc_id)
                    ]:
                        yield from _read_document_batches(
                            shard, entry["start"], indices[0], indices[-1] + 1
                        )

        repartitioned = shards.select("file", "start").repartition(
            get_shuffle_partitions(self._spark), "file"
        )
        return repartitioned.mapInArrow(
            read_shards, "doc_id long, start long, token_ids array<int>"
        )
