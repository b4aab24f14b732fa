"""Pack documents into training sequences with first-fit decreasing bin packing.

Documents are split into pieces that fit a sequence, and the pieces are hashed into groups. Spark sorts each
group by descending length; a tournament tree over the free space in its sequences then finds the first one
that fits a piece, in logarithmic time. Groups are independent, and each wastes about one sequence.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    desc,
    inline,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillbook.llm import arrays
from tillbook.llm.byte_pairs import TokenEncoder
from tillbook.llm.columns import LARGE_CHUNK_SIZE, sanitized_text, with_computed_columns

ID_TYPE = np.dtype("<u4")


class FirstFitPacker:
    """Equal-capacity bins indexed by a tournament tree. Each node stores the maximum free space in its subtree."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._bins = 1
        self._room = [0, capacity]

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin that fits it. Return the bin index and the item's offset in the bin."""
        if self._room[1] < size:
            self._double()
        free_space, node = self._room, 1
        while node < self._bins:
            node = 2 * node + (free_space[2 * node] < size)
        placement = node - self._bins, self._capacity - free_space[node]
        free_space[node] -= size
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        return placement

    def _double(self) -> None:
        free_space = (
            [0] * (2 * self._bins)
            + self._room[self._bins :]
            + [self._capacity] * self._bins
        )
        self._bins, self._room = 2 * self._bins, free_space
        for node in reversed(range(1, self._bins)):
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    group_size: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each `text` in full, append `end_id`, and assign every token to exactly one sequence.

    Returns one row per piece: `doc_id`, its `start` and `length` in the document, `doc_tokens`, the
    `ids` as little-endian unsigned 32-bit integers, its `sequence_id` and its `offset` in that sequence. Only
    documents longer than a sequence are split. Sequence ids are unique but not consecutive.

    A group has at most about `group_size` pieces and is streamed through its task. Groups are assigned by
    hash, so the result is independent of partitioning and task retries. Pieces of equal length are packed in
    id order.

    A null or empty text yields only `end_id`. Rows with a null or duplicate `doc_id` are packed like any other,
    empty input returns no pieces, and other columns are ignored.
    """
    coder = TokenEncoder(tokenizer_path)
    narrow_type = np.min_scalar_type(max(coder.vocabulary_size, end_id))
    texts = docs.select("doc_id", sanitized_text().alias("text"))
    max_pieces = (
        texts.agg(F.sum(octet_length("text") / sequence_length + 1)).first()[0] or 0
    )
    n_groups = round(max_pieces) // group_size + 1

    tokenize = partial(
        _tokenize_and_split,
        coder=coder,
        end_id=end_id,
        length=sequence_length,
        narrow_type=narrow_type,
    )
    ddl = "pieces array<struct<start: bigint, length: bigint, doc_tokens: bigint, ids: binary>>"
    pieces = with_computed_columns(texts, col("text"), tokenize, ddl, LARGE_CHUNK_SIZE)
    pieces = pieces.select("doc_id", inline("pieces"))
    sorted_pieces = (
        pieces.withColumn(
            "group", pmod(xxhash64(lit(seed), "doc_id", "start", "ids"), lit(n_groups))
        )
        .repartition("group")
        .sortWithinPartitions("group", desc("length"), "doc_id", "start", "ids")
    )
    schema = pieces.withColumns(
        dict.fromkeys(["sequence_id", "offset"], col("start"))
    ).schema
    return sorted_pieces.mapInArrow(
        partial(_fill, capacity=sequence_length, narrow_type=narrow_type), schema
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Return one row per sequence: its `ids`, `n_tokens` before padding, and its pieces' `doc_ids` and `offsets`.

    Sequences are padded to `sequence_length` unless their length is a power of two.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences = pieces.groupBy("sequence_id").agg(
        parts, F.sum("length").alias("n_tokens")
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        sequence_length
    )
    padded = rpad(
        ids,
        (length * ID_TYPE.itemsize).cast("int"),
        lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    piece_columns = col("parts.doc_id").alias("doc_ids"), col("parts.offset").alias(
        "offsets"
    )
    return sequences.select(
        "sequence_id", padded.alias("ids"), "n_tokens", *piece_columns
    )


def _tokenize_and_split(
    texts: pa.Array,
    coder: TokenEncoder,
    end_id: int,
    length: int,
    narrow_type: np.dtype,
) -> list:
    """Tokenize each text and split it into pieces. Token ids use the narrowest dtype until after the shuffle."""
    ids, offsets = coder.encode(texts)
    ids = np.insert(ids, offsets[1:], end_id).astype(narrow_type)
    doc_tokens = np.diff(offsets) + 1
    piece_counts = -(-doc_tokens // length)
    doc_idx, piece_idx = arrays.expand_counts(piece_counts)
    lengths = np.minimum(length, doc_tokens[doc_idx] - piece_idx * length)
    columns = [
        piece_idx * length,
        lengths,
        doc_tokens[doc_idx],
        arrays.to_binary_array(ids, arrays.counts_to_offsets(lengths)),
    ]
    pieces = pa.StructArray.from_arrays(
        columns, ["start", "length", "doc_tokens", "ids"]
    )
    return [arrays.to_list_array(pieces, arrays.counts_to_offsets(piece_counts))]


def _fill(
    batches: Iterator[pa.RecordBatch], capacity: int, narrow_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    current_group, packer = None, None
    for batch in batches:
        sequence_ids, offsets = [], []
        for group, length in zip(
            batch["group"].to_pylist(), batch["length"].to_pylist()
        ):
            if group != current_group:
                current_group = group
                packer = FirstFitPacker(capacity)
            bin_idx, offset = packer.place(length)
            sequence_ids.append(group << 32 | bin_idx)
            offsets.append(offset)
        data, byte_offsets = arrays.flatten_bytes(batch["ids"])
        ids = arrays.to_binary_array(
            data.view(narrow_type).astype(ID_TYPE), byte_offsets // narrow_type.itemsize
        )
        yield (
            batch.drop_columns(["ids", "group"])
            .append_column("ids", ids.cast(batch["ids"].type))
            .append_column("sequence_id", pa.array(sequence_ids, pa.int64()))
            .append_column("offset", pa.array(offsets, pa.int64()))
        )
