"""Write and read a corpus as binary files of Simple-8b encoded token ids.

A dataset is a directory with the token files under `shards` and a Parquet `index` that stores each
file's offset in the global token stream. A file consists of little-endian 64-bit words:

    header          MAGIC, the file's rank, and its token, document, word and escape counts
    documents       document ids, validity flags (0 for a null id), and token offsets
    block offsets   offsets into the words, followed by offsets into the escapes
    words           the encoded token ids
    escapes         32 bits each, padded to a word boundary
    trailer         the CRC-32 of all preceding bytes, and TRAILER

Spark's text writer writes a row's bytes unchanged and appends the line feed that completes the
trailer. Using it gives the files Spark's commit protocol and support for all of its file systems.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring, substring_index

from leadledger.llm import simple8b
from leadledger.llm.arrays import to_binary_array, lengths_to_offsets
from leadledger.llm.corpus import broadcast_if_small, select_id_and_text
from leadledger.llm.encoding import encoder_for
from leadledger.llm.tasks import (
    Batches,
    slice_by_size,
    map_batches,
    rebatch_by_text_size,
)

MAGIC = b"S8BIDS01"
TRAILER = b"END\n"
IDS_PER_FILE = 8 << 20

_HEADER_BYTES = 48
_IDS_PER_BATCH = 1 << 20
_INDEX_SCHEMA = "file string, rank bigint, n_ids bigint, start bigint"


@dataclass(frozen=True)
class TokenFile:
    """A single shard. Document `i` spans the token range `offsets[i]:offsets[i + 1]`."""

    rank: int
    doc_ids: pa.Array
    offsets: np.ndarray
    coded: simple8b.EncodedIds

    def to_bytes(self) -> bytes:
        encoded = self.coded
        header = [
            self.rank,
            encoded.n_ids,
            len(self.doc_ids),
            len(encoded.words),
            len(encoded.escapes),
        ]
        sections = [
            header,
            self.doc_ids.fill_null(0),
            self.doc_ids.is_valid(),
            self.offsets,
        ]
        sections += [
            encoded.word_offsets,
            encoded.escape_offsets,
            encoded.words.view(np.int64),
        ]
        escapes = np.pad(encoded.escapes, (0, len(encoded.escapes) % 2)).astype("<u4")
        body = b"".join(
            [MAGIC, *(np.asarray(section, "<i8") for section in sections), escapes]
        )
        return b"".join([body, zlib.crc32(body).to_bytes(4, "little"), TRAILER])

    @classmethod
    def from_bytes(cls, content: bytes | pa.Buffer) -> TokenFile:
        """Parse a file without decoding its tokens. Raise ValueError if truncated or corrupt."""
        view = memoryview(content).cast("B")
        if (
            view[:8] != MAGIC
            or view[-8:] != zlib.crc32(view[:-8]).to_bytes(4, "little") + TRAILER
        ):
            raise ValueError("not an intact token file")
        payload = np.frombuffer(view[8:-8], "<i8")
        rank, n_ids, n_docs, n_words, n_escapes = payload[:5].tolist()
        n_block_offsets = -(-n_ids // simple8b.IDS_PER_BLOCK) + 1
        doc_ids, has_id, offsets, *block_offsets, words, escapes = np.split(
            payload[5:],
            np.cumsum(
                [n_docs, n_docs, n_docs + 1, n_block_offsets, n_block_offsets, n_words]
            ),
        )
        encoded = simple8b.EncodedIds(
            n_ids, *block_offsets, words.view("<u8"), escapes.view("<u4")[:n_escapes]
        )
        return cls(rank, pa.array(doc_ids, mask=has_id == 0), offsets, encoded)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    ids_per_file: int = IDS_PER_FILE,
) -> None:
    """Tokenize each text, append `end_id`, and write the token ids in ascending `doc_id` order.

    `path` must not already contain a dataset. The index is written last, so any readable dataset
    is complete. Each file holds at most `ids_per_file` tokens, or a single oversized document.

    A null or empty text produces only `end_id`. Null `doc_id`s sort first, and rows with duplicate
    `doc_id`s are all written, ordered by text. Empty input produces a dataset with no documents.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    encode = partial(_encode_files, tokenizer_path, end_id, ids_per_file)
    contents = map_batches(sorted_docs, encode, "content binary")
    writer = contents.select(col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(f"{path}/shards", compression="none", lineSep="\n")

    headers = _read_shard_files(spark, path).withColumn(
        "content", substring("content", 1, _HEADER_BYTES)
    )
    file_sizes = map_batches(
        headers, _read_headers, "file string, rank bigint, n_ids bigint"
    )
    # The unpartitioned window is safe: it has one row per file, like Spark's own file listing.
    start = F.sum("n_ids").over(Window.orderBy("rank")) - col("n_ids")
    file_sizes.withColumn("start", start).write.parquet(f"{path}/index")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document with `doc_id`, global token offset `start`, `n_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers.
    """
    index = (
        spark.read.schema(_INDEX_SCHEMA)
        .parquet(f"{path}/index")
        .select("file", "start")
    )
    indexed_shards = _read_shard_files(spark, path).join(
        broadcast_if_small(index), "file"
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_batches(indexed_shards.select("content", "start"), _decode_files, schema)


def _read_shard_files(spark: SparkSession, path: str) -> DataFrame:
    shards = (
        spark.read.format("binaryFile").load(f"{path}/shards").where(col("length") > 0)
    )
    return shards.select(substring_index("path", "/", -1).alias("file"), "content")


def _encode_files(
    tokenizer_path: str, end_id: int, limit: int, batches: Batches
) -> Iterator[list]:
    chunks_per_file = _tokenize_into_files(tokenizer_path, end_id, limit, batches)
    for rank, chunks in enumerate(
        chunks_per_file, TaskContext.get().partitionId() << 32
    ):
        doc_ids, lengths, ids = zip(*chunks)
        offsets = lengths_to_offsets(np.concatenate(lengths))
        encoded = simple8b.encode(np.concatenate(ids))
        yield [
            [
                TokenFile(rank, pa.concat_arrays(doc_ids), offsets, encoded).to_bytes()[
                    :-1
                ]
            ]
        ]


def _tokenize_into_files(
    tokenizer_path: str, end_id: int, limit: int, batches: Batches
) -> Iterator[list]:
    """Yield a list of (document ids, lengths, token ids) chunks for each output file."""
    chunks, n_buffered = [], 0
    for batch in rebatch_by_text_size(batches):
        ids, offsets = encoder_for(tokenizer_path).ids(batch["text"], end_id)
        for doc_slice in slice_by_size(offsets, limit):
            bounds = offsets[doc_slice.start : doc_slice.stop + 1]
            if chunks and n_buffered + bounds[-1] - bounds[0] > limit:
                yield chunks
                chunks, n_buffered = [], 0
            chunks.append(
                (
                    batch["doc_id"][doc_slice],
                    np.diff(bounds),
                    ids[bounds[0] : bounds[-1]],
                )
            )
            n_buffered += bounds[-1] - bounds[0]
    if chunks:
        yield chunks


def _read_headers(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        headers = np.frombuffer(b"".join(batch["content"].to_pylist()), "<i8")
        headers = headers.reshape(len(batch), _HEADER_BYTES // 8)
        yield batch["file"], headers[:, 1], headers[:, 2]


def _decode_files(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        for content, start in zip(batch["content"], batch["start"].to_pylist()):
            file = TokenFile.from_bytes(content.as_buffer())
            for doc_slice in slice_by_size(file.offsets, _IDS_PER_BATCH):
                bounds = file.offsets[doc_slice.start : doc_slice.stop + 1]
                ids = to_binary_array(
                    file.coded.decode(bounds[0], bounds[-1]), bounds - bounds[0]
                )
                yield file.doc_ids[doc_slice], start + bounds[:-1], np.diff(bounds), ids
