"""Store a corpus as bit-packed token files that form a single stream ordered by document id.

Each task attempt writes a uniquely named file. A Parquet manifest, which Spark commits last, lists
only the files from committed attempts, so writes tolerate task retries and executor loss.
"""

import itertools
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id

from offblock.errors import ConfigurationError, TableStateError
from offblock.filesystem import exists, qualified
from offblock.llm.arrays import bounded_slices
from offblock.llm.text import text_slices, sanitize_text
from offblock.llm.token_file import (
    BLOCK_IDS,
    TokenFileReader,
    TokenFileWriter,
    bits_for,
)
from offblock.llm.tokenizing import encoder_for
from offblock.llm.workers import map_batches
from offblock.operators.ranking import running_totals
from offblock.scratch import checkpoint_and_measure, stage

_FILE_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, documents long, tokens long"
)
_IDS_PER_READ = 2**21


@dataclass(frozen=True)
class TokenStore:
    """A folder of token files, which must be accessible to both Spark and ``pyarrow.fs``."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_file: str,
        end_id: int,
        block_ids: int = BLOCK_IDS,
        key: str = "doc_id",
        text: str = "text",
    ) -> "TokenStore":
        """Tokenize every text, append ``end_id``, and write the token ids to a new folder.

        A null or empty text is stored as just ``end_id``. Rows with duplicate keys are all kept,
        ordered by text; rows with a null key cannot be ordered and are dropped. Writes one file
        per shuffle partition. Empty input produces a store with no token files.
        """
        spark = docs.sparkSession
        if not 0 <= end_id < 2**32 or block_ids < 1:
            raise ConfigurationError(
                "end_id must fit in 32 bits, and block_ids be at least 1."
            )
        if exists(spark, f"{path}/manifest"):
            raise TableStateError(f"{path} already holds a token store.")
        sorted_docs = (
            docs.select(
                col(key).cast("long").alias("doc_id"), sanitize_text(text).alias("text")
            )
            .filter(col("doc_id").isNotNull())
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id", "text")
        )
        write_partition = partial(
            _write_file, qualified(spark, path), tokenizer_file, end_id, block_ids
        )
        file_stats = map_batches(sorted_docs, write_partition, _FILE_SCHEMA)
        files = checkpoint_and_measure(
            stage(file_stats.withColumn("part", spark_partition_id()), "token-files")
        )
        manifest = running_totals(files, ["part"], {"end": "tokens"}).select(
            *file_stats.columns, (col("end") - col("tokens")).alias("start")
        )
        manifest.write.parquet(f"{path}/manifest")
        return cls(spark, path)

    def manifest(self) -> DataFrame:
        """Return one row per file with its name, document id range, size and ``start`` offset."""
        reader = self.spark.read.schema(f"{_FILE_SCHEMA}, start long")
        return reader.parquet(f"{self.path}/manifest")

    def read(self) -> DataFrame:
        """Read all documents as ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``ids``.

        ``ids`` holds little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``.
        """
        files = self.manifest().select("file", "start")
        return map_batches(
            files.repartition(max(1, files.count())),
            partial(_read_files, qualified(self.spark, self.path)),
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Read a token range, such as a training window, loading only the overlapping blocks."""
        overlaps = (col("start") < stop) & (col("start") + col("tokens") > start)
        spans = [np.zeros(0, np.uint32)]
        for entry in self.manifest().filter(overlaps).orderBy("start").collect():
            with _open_token_file(
                qualified(self.spark, self.path), entry.file
            ) as reader:
                spans.append(reader.tokens(start - entry.start, stop - entry.start))
        return np.concatenate(spans)

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with ``doc_id``, or raise ``KeyError``."""
        in_range = lit(doc_id).between(col("first_doc_id"), col("last_doc_id"))
        for entry in self.manifest().filter(in_range).orderBy("start").take(1):
            with _open_token_file(
                qualified(self.spark, self.path), entry.file
            ) as reader:
                index = np.searchsorted(reader.doc_ids, doc_id)
                if reader.doc_ids[index] == doc_id:
                    return reader.tokens(*reader.bounds[index : index + 2].tolist())
        raise KeyError(doc_id)


def _write_file(
    folder: str,
    tokenizer_file: str,
    end_id: int,
    block_ids: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunks = text_slices(batches)
    if (first_chunk := next(chunks, None)) is None:
        return
    encoder = encoder_for(tokenizer_file)
    name = f"tokens-{first_chunk['doc_id'][0].as_py():020}-{uuid.uuid4().hex}.bits"
    filesystem, base_path = _locate(folder)
    filesystem.create_dir(base_path)
    with filesystem.open_output_stream(f"{base_path}/{name}") as stream:
        writer = TokenFileWriter(
            stream, bits_for(max(encoder.largest_id, end_id)), block_ids
        )
        for chunk in itertools.chain([first_chunk], chunks):
            ids, lengths = encoder.encode(chunk["text"])
            ids_with_eos = np.insert(ids, np.cumsum(lengths), end_id)
            writer.add(chunk["doc_id"].to_numpy(), ids_with_eos, lengths + 1)
        writer.finish()
    yield pa.record_batch(
        {
            "file": [name],
            "first_doc_id": [writer.doc_ids[0]],
            "last_doc_id": [writer.doc_ids[-1]],
            "documents": [len(writer.doc_ids)],
            "tokens": [writer.bounds[-1]],
        }
    )


def _read_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in itertools.chain.from_iterable(batch.to_pylist() for batch in batches):
        with _open_token_file(folder, entry["file"]) as reader:
            lengths = np.diff(reader.bounds)
            for doc_slice in bounded_slices(lengths, _IDS_PER_READ):
                offsets = reader.bounds[doc_slice.start : doc_slice.stop + 1]
                ids = reader.tokens(int(offsets[0]), int(offsets[-1])).astype(
                    "<u4", copy=False
                )
                buffers = [
                    None,
                    pa.py_buffer(4 * (offsets - offsets[0])),
                    pa.py_buffer(ids),
                ]
                binary_ids = pa.Array.from_buffers(
                    pa.large_binary(), len(offsets) - 1, buffers
                )
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[doc_slice],
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": lengths[doc_slice],
                        "ids": binary_ids.cast(pa.binary()),
                    }
                )


@contextmanager
def _open_token_file(folder: str, name: str) -> Iterator[TokenFileReader]:
    filesystem, base_path = _locate(folder)
    with filesystem.open_input_file(f"{base_path}/{name}") as stream:
        yield TokenFileReader(stream)


def _locate(folder: str) -> tuple[fs.FileSystem, str]:
    # Hadoop does not URL-encode its paths, so pass a mounted folder as a plain path, not a URI.
    return fs.FileSystem.from_uri(folder.removeprefix("file:"))
