"""Store a corpus as a single stream of token ids in binary files that support random access.

Each output version contains ``files/*.dac`` (see ``addressable_codes``) and a Parquet ``manifest`` with each file's
stream offset. Tasks write uniquely named files and Spark commits the manifest, so orphaned files from failed or retried
tasks are never read. The output must be on a file system that Arrow supports, such as HDFS, S3 or a mount.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from vitalgrid.llm.addressable_codes import TokenFileReader, encode_file
from vitalgrid.llm.batches import (
    CHUNK_BYTES,
    TOKEN_ID_DTYPE,
    lengths_to_offsets,
    iter_chunk_slices,
    flatten,
    rechunk_text_batches,
    unflatten,
    to_utf8_bytes,
)
from vitalgrid.llm.sharing import share
from vitalgrid.llm.tokenizing import build_tokenizer_encoder, append_end_id
from vitalgrid.llm.word_cache import WordCache
from vitalgrid.operators.joins import lookup_join
from vitalgrid.operators.ordering import with_running_totals
from vitalgrid.operators.planning import get_shuffle_partitions
from vitalgrid.sources.files import qualify_path
from vitalgrid.sources.outputs import VersionedOutput
from vitalgrid.sources.scratch import materialize

TOKENS_PER_FILE = 2**23


def _iter_file_contents(
    batches: Iterable[pa.RecordBatch],
    encoder: WordCache,
    end_id: int,
    tokens_per_file: int,
) -> Iterator[list[np.ndarray]]:
    """Yield the document ids, document lengths and token ids for each output file."""
    buffer, buffered_tokens = [], 0
    for chunk in rechunk_text_batches(batches):
        token_ids, offsets = append_end_id(
            *flatten(encoder.encode(chunk["text"]), TOKEN_ID_DTYPE), end_id
        )
        for row_slice in iter_chunk_slices(offsets, tokens_per_file):
            slice_tokens = token_ids[offsets[row_slice.start] : offsets[row_slice.stop]]
            if buffer and buffered_tokens + len(slice_tokens) > tokens_per_file:
                yield [np.concatenate(column) for column in zip(*buffer)]
                buffer, buffered_tokens = [], 0
            buffer.append(
                (
                    np.array(chunk["doc_id"][row_slice]),
                    np.diff(offsets)[row_slice],
                    slice_tokens,
                )
            )
            buffered_tokens += len(slice_tokens)
    if buffer:
        yield [np.concatenate(column) for column in zip(*buffer)]


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Overwrite the stream at ``path`` with the tokenized documents in ``doc_id`` order, each followed by ``end_id``.

    A null or empty text produces only the end id. Documents are never split, so one longer than ``tokens_per_file``
    gets its own file. Rows with duplicate ids are all written, ordered by text; rows with a null id are dropped.
    Other columns are ignored, and empty input produces a stream with no files.
    """
    spark = docs.sparkSession
    encoder_bc = share(spark, build_tokenizer_encoder(tokenizer_path))
    texts_df = docs.select(
        col("doc_id").cast("bigint"), to_utf8_bytes("text").alias("text")
    ).dropna(subset="doc_id")
    # Sort before encoding, since texts are smaller than their token ids.
    sorted_df = texts_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )

    with VersionedOutput(spark, path).new_version() as version:
        folder = qualify_path(spark, f"{version.path}/files")

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, folder_path = FileSystem.from_uri(folder)
            fs.create_dir(folder_path)
            contents = _iter_file_contents(
                batches, encoder_bc.value, end_id, tokens_per_file
            )
            for file_index, (doc_ids, lengths, token_ids) in enumerate(contents):
                name = f"{doc_ids[0]:019d}-{uuid.uuid4().hex}.dac"
                with fs.open_output_stream(f"{folder_path}/{name}") as sink:
                    sink.write(
                        encode_file(doc_ids, lengths_to_offsets(lengths), token_ids)
                    )
                entry = {
                    "file": name,
                    "first_doc_id": doc_ids[0],
                    "number": file_index,
                    "n_tokens": len(token_ids),
                }
                yield pa.RecordBatch.from_pylist([entry])

        files_df = sorted_df.mapInArrow(
            write_partition,
            "file string, first_doc_id bigint, number bigint, n_tokens bigint",
        )
        running_totals_df = with_running_totals(
            materialize(files_df), [], ["first_doc_id", "number"], ["n_tokens"]
        )
        start = (col("running_n_tokens") - col("n_tokens")).alias("start")
        running_totals_df.select(
            "file", "first_doc_id", start, "n_tokens"
        ).write.parquet(f"{version.path}/manifest")


def _load_current_version(spark: SparkSession, path: str) -> tuple[DataFrame, str]:
    version = VersionedOutput(spark, path).current()
    return spark.read.parquet(f"{version.path}/manifest"), qualify_path(
        spark, f"{version.path}/files"
    )


@contextmanager
def _open_file(folder: str, name: str) -> Iterator[TokenFileReader]:
    fs, folder_path = FileSystem.from_uri(folder)
    with fs.open_input_file(f"{folder_path}/{name}") as source:
        yield TokenFileReader(source)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: ``doc_id``, its ``start`` offset in the stream, and packed ``ids`` with the end id."""
    manifest_df, folder = _load_current_version(spark, path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with _open_file(folder, entry["file"]) as reader:
                doc_ids, offsets = reader.documents()
                for row_slice in iter_chunk_slices(
                    offsets, CHUNK_BYTES // TOKEN_ID_DTYPE.itemsize
                ):
                    chunk_offsets = offsets[row_slice.start : row_slice.stop + 1]
                    token_ids = unflatten(
                        reader.read(int(chunk_offsets[0]), int(chunk_offsets[-1])),
                        chunk_offsets - chunk_offsets[0],
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": doc_ids[row_slice],
                            "start": entry["start"] + chunk_offsets[:-1],
                            "ids": token_ids,
                        }
                    )

    repartitioned_df = manifest_df.repartition(get_shuffle_partitions(spark), "start")
    return repartitioned_df.mapInArrow(
        read_partition, "doc_id bigint, start bigint, ids binary"
    )


def lookup_tokens(positions: DataFrame, path: str) -> DataFrame:
    """Look up the ``token_id`` at each distinct ``position``. Null and out-of-range positions are dropped."""
    manifest_df, folder = _load_current_version(positions.sparkSession, path)
    range_buckets = expr(
        f"explode(sequence(start div {TOKENS_PER_FILE}, (start + n_tokens - 1) div {TOKENS_PER_FILE}))"
    )
    requested_df = positions.select(col("position").cast("bigint")).distinct()
    requested_df = requested_df.withColumn(
        "zone", expr(f"position div {TOKENS_PER_FILE}")
    )
    matched_df = lookup_join(
        requested_df, manifest_df.withColumn("zone", range_buckets), ["zone"]
    )
    offset_in_file = col("position") - col("start")
    matched_df = matched_df.where(
        offset_in_file.between(0, col("n_tokens") - 1)
    ).select("file", "position", offset_in_file.alias("place"))

    def fetch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, rows in (
            group for batch in batches for group in batch.to_pandas().groupby("file")
        ):
            with _open_file(folder, name) as reader:
                token_ids = [
                    int(reader.read(offset, offset + 1)[0])
                    for offset in rows["place"].tolist()
                ]
            yield pa.record_batch(
                {"position": rows["position"].to_numpy(), "token_id": token_ids}
            )

    return matched_df.sortWithinPartitions("position").mapInArrow(
        fetch_tokens, "position bigint, token_id bigint"
    )
