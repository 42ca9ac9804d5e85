"""On-disk storage for a tokenised corpus: one wavelet matrix per shard, each in its own compressed file.

    folder/shards/*.zstd.parquet   one single-row file per shard, with its bit planes and document table
    folder/parts/                  for each partition of shards, the number of tokens before it

A shard holds whole documents in ascending ``doc_id`` order. Parquet is only the container format: it lets
Spark commit the files on any file system, even if executors are lost.
Tokens are looked up, counted and located directly on the bit planes, without decoding a shard.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.llm.arrays import to_binary_array, lengths_to_offsets
from shiftbook.llm.corpus import sort_documents_by_id, exclusive_prefix_sums
from shiftbook.llm.encoding import TOKEN_DTYPE, WordEncoder
from shiftbook.llm.tasks import Columns, map_partitions, split_batches
from shiftbook.llm.wavelet import WaveletMatrix, build_planes

_SHARD_SCHEMA = "part int, offset long, size long, doc_ids array<long>, doc_sizes array<long>, planes binary"
_PARTITION_SCHEMA = "part int, before long"

TokenizedDocument = tuple[int, int, np.ndarray]


@dataclass(frozen=True)
class Shard:
    """A loaded shard: its ``start`` position in the corpus, document ids and offsets (``edges``), and tokens."""

    start: int
    doc_ids: np.ndarray
    edges: np.ndarray
    tokens: WaveletMatrix


@dataclass(frozen=True)
class TokenFiles:
    """Reader for the output of `write_token_files`. Token positions are zero-based and corpus-wide."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Return each ``doc_id`` with its ``start``, ``n_tokens`` and token ``ids``, including the end id."""

        def decode_shard(shard: Shard) -> Iterator[Columns]:
            yield {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.edges[:-1],
                "n_tokens": np.diff(shard.edges),
                "ids": to_binary_array(
                    shard.tokens.values().astype(TOKEN_DTYPE), shard.edges
                ),
            }

        return _map_shards(
            self._shards(),
            decode_shard,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return the ``token`` at each distinct ``position``. Out-of-range positions produce no row."""
        targets = np.unique(np.array(positions, np.int64))

        def lookup_tokens(shard: Shard) -> Iterator[Columns]:
            in_shard = targets[
                (targets >= shard.start) & (targets < shard.start + shard.tokens.size)
            ]
            yield {
                "position": in_shard,
                "token": shard.tokens.access(in_shard - shard.start),
            }

        # Find matching shards without reading their planes, then push down literal filters to skip the other files.
        contains_target = F.exists(
            F.lit(targets),
            lambda pos: (pos - F.col("start")).between(0, F.col("size") - 1),
        )
        shards_df = self._shards().where(contains_target)
        shard_keys = shards_df.select("part", "offset").collect()
        for name in ("part", "offset"):
            shards_df = shards_df.where(
                F.col(name).isin([row[name] for row in shard_keys])
            )
        return _map_shards(shards_df, lookup_tokens, "position long, token long")

    def count(self, tokens: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each distinct ``token`` in the corpus. An empty corpus produces no rows."""
        unique_tokens = sorted(set(tokens))

        def count_tokens(shard: Shard) -> Iterator[Columns]:
            yield {
                "token": unique_tokens,
                "occurrences": [shard.tokens.count(token) for token in unique_tokens],
            }

        shard_counts_df = _map_shards(
            self._shards(), count_tokens, "token long, occurrences long"
        )
        return shard_counts_df.groupBy("token").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def locate(self, token: int) -> DataFrame:
        """Return every ``position`` of a token, with its ``doc_id`` and its ``offset`` in that document."""

        def locate_token(shard: Shard) -> Iterator[Columns]:
            positions = shard.tokens.locate(token)
            doc_indices = np.searchsorted(shard.edges, positions, "right") - 1
            offsets = positions - shard.edges[doc_indices]
            yield {
                "position": shard.start + positions,
                "doc_id": shard.doc_ids[doc_indices],
                "offset": offsets,
            }

        return _map_shards(
            self._shards(), locate_token, "position long, doc_id long, offset long"
        )

    def _shards(self) -> DataFrame:
        shards_df = self.spark.read.schema(_SHARD_SCHEMA).parquet(
            f"{self.folder}/shards"
        )
        parts_df = self.spark.read.schema(_PARTITION_SCHEMA).parquet(
            f"{self.folder}/parts"
        )
        return shards_df.join(F.broadcast(parts_df), "part").withColumn(
            "start", F.col("before") + F.col("offset")
        )


def _map_shards(
    shards_df: DataFrame, func: Callable[[Shard], Iterable[Columns]], schema: str
) -> DataFrame:
    def process_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches, "planes"):
            for row in batch.to_pylist():
                doc_ids = np.array(row["doc_ids"])
                offsets = lengths_to_offsets(row["doc_sizes"])
                yield from func(
                    Shard(
                        row["start"],
                        doc_ids,
                        offsets,
                        WaveletMatrix(row["planes"], row["size"]),
                    )
                )

    return map_partitions(shards_df, process_shards, schema)


def _group_into_shards(
    documents: Iterable[TokenizedDocument], shard_tokens: int
) -> Iterator[list[TokenizedDocument]]:
    shard, num_tokens = [], 0
    for document in documents:
        shard.append(document)
        num_tokens += len(document[-1])
        if num_tokens >= shard_tokens:
            yield shard
            shard, num_tokens = [], 0
    if shard:
        yield shard


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    tokenizer: WordEncoder,
    end_id: int,
    shard_tokens: int = 1 << 21,
) -> TokenFiles:
    """Tokenise each document, append ``end_id``, and write the corpus to a folder with no existing token files.

    A shard is closed once it holds at least ``shard_tokens`` tokens, and documents are never split across
    shards. A null or empty text is stored as just the end id, and an empty table produces no shards.
    See `deduplicate_documents` for how null ids, duplicate ids and extra columns are handled.
    """
    spark = docs_df.sparkSession
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)

    def encode_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[TokenizedDocument]:
        for batch in split_batches(batches, "text"):
            ids, offsets = tokenizer_bc.value.encode(batch["text"], end_id)
            yield from zip(
                batch["part"].to_pylist(),
                batch["doc_id"].to_pylist(),
                np.split(ids, offsets[1:-1]),
            )

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        offset = 0
        for documents in _group_into_shards(encode_documents(batches), shard_tokens):
            parts, doc_ids, token_ids = zip(*documents)
            doc_sizes = list(map(len, token_ids))
            yield {
                "part": parts[:1],
                "offset": [offset],
                "size": [sum(doc_sizes)],
                "doc_ids": [doc_ids],
                "doc_sizes": [doc_sizes],
                "planes": [build_planes(np.concatenate(token_ids))],
            }
            offset += sum(doc_sizes)

    shards_df = map_partitions(
        sort_documents_by_id(docs_df), build_shards, _SHARD_SCHEMA
    )
    shards_df.write.options(maxRecordsPerFile=1, compression="zstd").parquet(
        f"{folder}/shards"
    )
    written_df = spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards")
    exclusive_prefix_sums(written_df, ["part"], "size").write.parquet(f"{folder}/parts")
    return TokenFiles(spark, folder)
