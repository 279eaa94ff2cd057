"""Storage for a corpus's token ids in Parquet list columns, laid out for selective reads."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, least, left, lit

from tickloom.llm.texts import (
    Columns,
    to_list_array,
    map_batches,
    iter_slice_bounds,
    text_or_empty,
)
from tickloom.llm.tokenizing import encoder_for, read_vocabulary

TOKENS_SCHEMA = "doc_id long, part int, part_start long, n_tokens long, ids array<int>"
PARTS_SCHEMA = "part int, first_token long, part_tokens long"


@dataclass(frozen=True)
class FileLayout:
    """Parquet storage settings for token ids.

    `dictionary` encoding bit-packs ids to the width needed for each row group's vocabulary, which suits text.
    `delta` encoding stores differences and avoids reading a dictionary page. Every page is listed in the
    file's page index, so reading one document decodes a single page of at most `page_rows` documents.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 32 * 1024**2
    page_bytes: int = 256 * 1024
    page_rows: int = 128
    compression: str = "zstd"

    def __post_init__(self):
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"the encoding is dictionary or delta, not {self.encoding!r}"
            )

    def writer_options(self) -> dict[str, str | int | bool]:
        """Return the Parquet writer options.

        Version 2 pages delta-encode non-dictionary integers, which suits the ascending metadata columns.
        """
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        }


@dataclass(frozen=True)
class TokenStore:
    """A tokenized corpus at `path`, with token files under `tokens` and each file's global offset under `parts`.

    Rows are sorted by `doc_id`, both within files and across files in name order. A document's `start` is
    the total token count of all preceding documents.
    """

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_file: str,
        end_id: int,
        layout: FileLayout = FileLayout(),
    ) -> "TokenStore":
        """Tokenize each text without truncation, append `end_id` and write the ids to the new directory `path`.

        Texts are shuffled once, to range-partition them by id, and tokenized once. A null or empty text is
        stored as just `end_id`. No rows are dropped: null ids sort first, and rows with the same id are
        ordered by text. Other columns are ignored. Empty input produces an empty store.
        """
        spark = docs.sparkSession
        texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
        # Using a text prefix lets rows with the same id span partitions while keeping the sampled bounds small.
        ordered = texts.repartitionByRange(
            "doc_id", left("text", lit(32))
        ).sortWithinPartitions("doc_id", "text")
        encode = partial(
            _encode_part, vocabulary=read_vocabulary(tokenizer_file), end_id=end_id
        )
        map_batches(ordered, encode, TOKENS_SCHEMA).write.options(
            **layout.writer_options()
        ).parquet(f"{path}/tokens")

        store = cls(spark, path)
        parts = (
            store._tokens().groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
        )
        first_token = F.sum("part_tokens").over(Window.orderBy("part")) - col(
            "part_tokens"
        )
        parts.select(
            "part", first_token.alias("first_token"), "part_tokens"
        ).write.parquet(f"{path}/parts")
        return store

    def documents(self) -> DataFrame:
        """Return `doc_id`, `start`, `n_tokens` and `ids`. Filters on `doc_id` prune files, row groups and pages."""
        joined = self._tokens().join(broadcast(self._parts()), "part")
        return joined.select(
            "doc_id",
            (col("first_token") + col("part_start")).alias("start"),
            "n_tokens",
            "ids",
        )

    def metadata(self) -> DataFrame:
        """Return `doc_id`, `start` and `n_tokens` without reading any token ids."""
        return self.documents().drop("ids")

    def span(self, start: int, stop: int) -> DataFrame:
        """Return the tokens at corpus positions `[start, stop)` as `doc_id`, `start` and `ids` per document.

        Metadata is read first so that only the pages of the relevant documents are decoded.
        """
        begin = greatest("start", lit(start))
        end = least(col("start") + col("n_tokens"), lit(stop))
        min_doc_id, max_doc_id = (
            self.metadata()
            .filter(begin < end)
            .agg(F.min("doc_id"), F.max("doc_id"))
            .first()
        )
        candidates = self.documents().filter(
            col("doc_id").between(min_doc_id, max_doc_id) | col("doc_id").isNull()
        )
        ids = F.slice(
            "ids", (begin - col("start") + 1).cast("int"), (end - begin).cast("int")
        )
        return candidates.filter(begin < end).select(
            "doc_id", begin.alias("start"), ids.alias("ids")
        )

    def _tokens(self) -> DataFrame:
        return self.spark.read.schema(TOKENS_SCHEMA).parquet(f"{self.path}/tokens")

    def _parts(self) -> DataFrame:
        """Read the partition offsets: one row per write task, so at most the writer's shuffle partition count."""
        return self.spark.read.schema(PARTS_SCHEMA).parquet(f"{self.path}/parts")


def _encode_part(
    batches: Iterator[pa.RecordBatch], vocabulary: str, end_id: int
) -> Iterator[Columns]:
    partition_id = TaskContext.get().partitionId()
    tokens_written = 0
    for batch in batches:
        for start, stop in iter_slice_bounds(batch["text"]):
            ids, offsets = encoder_for(vocabulary).encode(
                batch["text"][start:stop], end_id
            )
            yield {
                "doc_id": batch["doc_id"][start:stop],
                "part": np.full(stop - start, partition_id),
                "part_start": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_list_array(ids, offsets),
            }
            tokens_written += len(ids)
