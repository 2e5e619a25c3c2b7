"""Sequence packing: fit tokenized documents into training sequences with little padding and few splits.

Each document is split into full sequences and one shorter piece. Only the histogram of piece lengths is collected to
the driver, where the cutting-stock solver turns it into packing patterns. Pieces are then ranked within each length,
and the rank determines a piece's sequence and slot.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.llm.arrays import StringBuffer, byte_lengths, members, chunk_slices
from stayline.llm.corpus import (
    CHUNK_BYTES,
    KEY_COLUMNS,
    KEY_SCHEMA,
    select_keyed_text,
    broadcast_by_value,
)
from stayline.llm.cutting_stock import plan_patterns
from stayline.llm.vocabulary import FragmentEncoder, FragmentCache, TokenizerFile
from stayline.operators.ordering import rank
from stayline.runtime import create_local_df, broadcast_if_small, stored

ID_TYPE = np.dtype("<u4")
# The linear program keeps a square matrix with a row per length: 128 MB at this capacity.
MAX_CAPACITY = 4096

_PIECE_SCHEMA = (
    f"{KEY_SCHEMA}, doc_id long, start long, length long, doc_tokens long, ids binary"
)
_SLOT_SCHEMA = "length long, first_rank long, last_rank long, origin long, copies long, stride long"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    capacity: int = 1024,
    end_id: int = 0,
    cut_cost: float = 0.01,
) -> DataFrame:
    """Assign every token of every document to one position in a sequence of at most ``capacity`` tokens.

    Each document is encoded with the ``tokenizers`` file, without adding special tokens, and ``end_id`` is appended;
    null or empty text yields only ``end_id``. Every row is packed, including duplicate rows and rows with null or
    duplicate ids. A piece shorter than a sequence is split again only if keeping it intact would waste more than
    ``cut_cost`` of a sequence, or if rounding leaves it unassigned.

    Returns one row per piece with ``doc_id``, ``start`` (token offset in the document), ``length``, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id`` (zero-based), ``offset`` (contiguous from 0) and ``ids`` (little-endian uint32).
    """
    if not 1 <= capacity <= MAX_CAPACITY or cut_cost <= 0:
        raise ValueError(
            f"The capacity must lie between 1 and {MAX_CAPACITY}, and the cost of a cut above 0"
        )
    spark = docs.sparkSession
    encoder = broadcast_by_value(
        spark, FragmentEncoder(TokenizerFile.read(tokenizer_path))
    )
    texts = select_keyed_text(docs).withColumn("text", F.make_valid_utf8("text"))
    pieces = texts.mapInArrow(
        lambda batches: _tokenize(batches, encoder(), capacity, end_id), _PIECE_SCHEMA
    )
    indexed = pieces.withColumns(
        {"piece": F.monotonically_increasing_id(), "ids_crc32": F.crc32("ids")}
    )
    pieces = stored(indexed, "token-pieces")

    histogram = dict(pieces.groupBy("length").count().collect())
    # The plan has only a few patterns per length, so the slot table is bounded by the capacity, not the data size.
    slots = create_local_df(
        spark,
        _allocate_slots(*plan_patterns(histogram, capacity, cut_cost), capacity),
        _SLOT_SCHEMA,
    )
    ranked = rank(
        pieces.select("length", *KEY_COLUMNS, "start", "piece"),
        ["length"],
        [*KEY_COLUMNS, "start", "piece"],
        "rank",
    )
    placements = (
        ranked.join(F.broadcast(slots), "length")
        .filter("rank BETWEEN first_rank AND last_rank")
        .withColumn("turn", F.expr("rank - first_rank"))
        .selectExpr(
            "piece",
            "length",
            "origin + (turn DIV copies) * stride + (turn % copies) * length AS position",
        )
    )

    remaining = capacity - F.col("position") % capacity
    intact_pieces = pieces.join(
        placements.filter(F.col("length") <= remaining).drop("length"), "piece"
    )
    overflow = broadcast_if_small(
        placements.filter(F.col("length") > remaining).drop("length")
    )
    split_pieces = _split_at_sequence_boundary(
        pieces.filter(F.col("length") < capacity).join(overflow, "piece"), remaining
    )
    return intact_pieces.unionByName(split_pieces).selectExpr(
        *("doc_id", "start", "length", "ids_crc32", "doc_tokens"),
        f"position DIV {capacity} AS sequence_id",
        f"position % {capacity} AS offset",
        "ids",
    )


def assemble_sequences(
    pieces: DataFrame, *, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into rows of ``sequence_id``, ``n_tokens``, piece ``offsets`` and padded ``ids``.

    Sequences are padded to the capacity, except those whose length is a power of two.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts.alias("parts")
    )
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded = F.rpad(
        ids,
        padded_length * ID_TYPE.itemsize,
        F.lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("parts.offset").alias("offsets"),
        padded.alias("ids"),
    )


def _tokenize(
    batches: Iterator[pa.RecordBatch],
    encoder: FragmentEncoder,
    capacity: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents and split them every ``capacity`` tokens."""
    cache = FragmentCache(encoder.prepare())
    for batch in batches:
        for chunk in chunk_slices(byte_lengths(batch["text"]), CHUNK_BYTES):
            fragments, codes, offsets = encoder.file.fragments(batch["text"][chunk])
            encoded = StringBuffer.of(
                pa.array(cache(fragments), pa.large_binary()).take(codes)
            )
            doc_offsets = encoded.offsets[offsets] // ID_TYPE.itemsize
            ids = np.insert(encoded.data.view(ID_TYPE), doc_offsets[1:], end_id)
            doc_offsets += np.arange(len(doc_offsets))
            doc_lengths = np.diff(doc_offsets)
            rows, piece_indices = members(-(-doc_lengths // capacity))
            bounds = np.append(doc_offsets[rows] + piece_indices * capacity, len(ids))
            columns = {
                name: batch[name][chunk].take(rows) for name in (*KEY_COLUMNS, "doc_id")
            }
            columns |= {
                "start": piece_indices * capacity,
                "length": np.diff(bounds),
                "doc_tokens": doc_lengths[rows],
            }
            columns["ids"] = (
                StringBuffer(ids.view(np.uint8), bounds * ID_TYPE.itemsize)
                .to_arrow()
                .cast(pa.binary())
            )
            yield pa.record_batch(columns)


def _allocate_slots(
    pattern_counts: Counter, leftover_counts: Counter, capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield rank ranges and the positions of their pieces in the concatenation of all sequences.

    Starting at ``origin``, ``copies`` adjacent pieces are placed every ``stride`` tokens. Leftover pieces go last.
    """
    allocated, origin = Counter(), 0
    for pattern, count in sorted(pattern_counts.items(), reverse=True):
        offset = 0
        for length, copies in Counter(pattern).items():
            yield length, allocated[length] + 1, allocated[
                length
            ] + count * copies, origin + offset, copies, capacity
            allocated[length] += count * copies
            offset += length * copies
        origin += count * capacity
    for length, count in sorted(leftover_counts.items(), reverse=True):
        yield length, allocated[length] + 1, allocated[
            length
        ] + count, origin, 1, length
        origin += count * length


def _split_at_sequence_boundary(
    pieces: DataFrame, remaining_capacity: Column
) -> DataFrame:
    """Split each piece at the end of its sequence, moving the remainder to the start of the next one."""
    splits = F.array(
        F.struct(
            F.lit(0).cast("long").alias("skipped"), remaining_capacity.alias("taken")
        ),
        F.struct(
            remaining_capacity.alias("skipped"),
            (F.col("length") - remaining_capacity).alias("taken"),
        ),
    )
    offset, length = F.col("skipped"), F.col("taken")
    ids = F.substring(
        "ids",
        (offset * ID_TYPE.itemsize + 1).cast("int"),
        (length * ID_TYPE.itemsize).cast("int"),
    )
    position_columns = {
        "start": F.col("start") + offset,
        "position": F.col("position") + offset,
    }
    token_columns = {"length": length, "ids": ids, "ids_crc32": F.crc32(ids)}
    return (
        pieces.select("*", F.inline(splits))
        .withColumns(position_columns | token_columns)
        .drop("skipped", "taken")
    )
