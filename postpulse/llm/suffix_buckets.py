"""Distributed radix passes that partition all suffixes into buckets by anchor.

Each shuffle resolves one digit of the bucket number, most significant first. A digit has at most a
few thousand values, so the data a task sends to each is still large enough to be worth compressing
as one packet, however many buckets the corpus needs.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
    zeroifnull,
)

from postpulse.llm.arrays import (
    binary_array,
    run_start_mask,
    flatten_bytes,
    mix64,
    split_batches,
)
from postpulse.llm.documents import Batches, map_batches, iter_rows
from postpulse.llm.pieces import (
    BLOCK_BYTES,
    CHUNK_BYTES,
    PIECE_COLUMNS,
    anchor_lengths,
    split_at_anchors,
    pieces_to_spans,
    deduplicate_pieces,
)
from postpulse.operators.joins import build_id_bitmaps

# At one bit per bucket, this caps each bitmap of skewed buckets at 32 MB.
_MAX_BUCKETS = 2**28
_SAMPLED_WINDOWS_PER_BUCKET = 2**14

# A shuffle payload: pieces with their ``bucket``, or spans of pieces already found to be duplicates.
type Cargo = pa.RecordBatch | np.ndarray


@dataclass(frozen=True)
class Routing:
    """Assigns each suffix to a bucket. The choice of routing does not affect the result.

    A phrase that occurs in many contexts would skew its anchor's bucket. Suffixes whose bucket is
    flagged in a ``crowded`` bitmap are therefore repartitioned by a longer anchor, and finally by
    their whole window.
    """

    window: int
    buckets: int
    crowded: tuple[np.ndarray, ...] = ()

    def pieces(self, chunks: Batches, level: int = 0) -> Iterator[pa.RecordBatch]:
        """Split ``chunks`` into pieces and assign each a ``bucket``."""
        for batch in split_batches(chunks, "data", 2 * CHUNK_BYTES):
            pieces, anchors = split_at_anchors(
                batch, self.window, anchor_lengths(self.window)[level]
            )
            bucket = mix64(anchors) % self.buckets
            pieces = pieces.append_column("bucket", pa.array(bucket.view(np.int64)))
            if level < len(self.crowded):
                is_skewed = (
                    self.crowded[level][bucket >> 6] >> (bucket & 63) & 1
                ).astype(bool)
                yield from self.pieces([pieces.filter(is_skewed)], level + 1)
                pieces = pieces.filter(~is_skewed)
            yield pieces


def chunk_texts(texts: DataFrame, window: int) -> DataFrame:
    """Split each document's ``data`` into bounded chunks that contain every window exactly once."""
    last_start = F.length("data") - window
    start = explode(sequence(lit(0), last_start, lit(CHUNK_BYTES)))
    chunk = substring("data", col("start") + 1, CHUNK_BYTES + window - 1)
    return (
        texts.filter(last_start >= 0)
        .withColumn("start", start)
        .select("doc_id", col("start").cast("bigint"), chunk.alias("data"))
    )


def plan_routing(chunks: DataFrame, window: int, bucket_windows: int) -> Routing:
    """Build a routing that splits buckets estimated by sampling to exceed twice the target size."""
    (total_bytes,) = chunks.agg(zeroifnull(F.sum(F.length("data")))).first()
    routing = Routing(window, min(total_bytes // bucket_windows + 1, _MAX_BUCKETS))
    target_size = max(bucket_windows, total_bytes // routing.buckets)
    fraction = min(1.0, _SAMPLED_WINDOWS_PER_BUCKET / target_size)
    for _ in anchor_lengths(window)[1:]:
        loads = bucket_loads(chunks.sample(fraction, seed=0), routing)
        skewed_buckets = loads.filter(col("windows") > 2 * target_size * fraction)
        blocks, bits = build_id_bitmaps(skewed_buckets, "bucket").toArrow().columns
        if not len(blocks):
            break
        bitmap = np.zeros(routing.buckets // 64 + 1, np.uint64)
        bitmap[blocks.to_numpy()] = bits.to_numpy().view(np.uint64)
        routing = replace(routing, crowded=(*routing.crowded, bitmap))
    return routing


def bucket_loads(chunks: DataFrame, routing: Routing) -> DataFrame:
    """Count the ``windows`` from ``chunks`` that each ``bucket`` would receive."""
    routing_bc = chunks.sparkSession.sparkContext.broadcast(routing)

    def count_windows(batches: Batches) -> Iterator[list]:
        for payload in _build_blocks(routing_bc.value.pieces(batches)):
            if isinstance(payload, pa.RecordBatch):
                _, start, end = pieces_to_spans(payload)
                yield [payload["bucket"], end - start - routing_bc.value.window + 1]

    loads = map_batches(chunks, count_windows, "bucket long, windows long")
    return loads.groupBy("bucket").agg(F.sum("windows").alias("windows"))


def shuffle_to_buckets(chunks: DataFrame, routing: Routing, fan_out: int) -> DataFrame:
    """Shuffle ``chunks`` into packets for ``unpack``, each bucket contiguous in one partition."""
    routing_bc = chunks.sparkSession.sparkContext.broadcast(routing)
    num_passes = max(math.ceil(math.log(routing.buckets, fan_out)), 1)
    radix = math.ceil(routing.buckets ** (1 / num_passes))
    # Sort for determinism, so a retried task builds the same blocks and emits the same packets.
    df = chunks.sortWithinPartitions("doc_id", "start")
    readers = [lambda batches: routing_bc.value.pieces(batches)] + [unpack] * (
        num_passes - 1
    )
    for digits_left, reader in zip(reversed(range(num_passes)), readers):
        df = _shuffle(df, reader, radix**digits_left, routing.buckets)
    return df


def unpack(packets: Batches) -> Iterator[Cargo]:
    """Decompress and deserialize each packet into pieces or duplicate spans."""
    for packet in iter_rows(packets, "data"):
        planes = np.frombuffer(
            zstandard.decompress(packet["places"]), np.uint8
        ).reshape(8, -1)
        doc_id_deltas, start, length, bucket = (
            planes.T.copy().view(np.int64).reshape(4, -1)
        )
        if packet["data"] is None:
            yield np.stack([np.cumsum(doc_id_deltas), start, start + length])
        else:
            data = binary_array(zstandard.decompress(packet["data"]), length)
            columns = [
                np.cumsum(doc_id_deltas),
                start,
                data,
                bucket + packet["first_bucket"],
            ]
            yield pa.record_batch(columns, [*PIECE_COLUMNS, "bucket"])


def _shuffle(
    df: DataFrame,
    reader: Callable[[Batches], Iterable[Cargo]],
    range_size: int,
    num_buckets: int,
) -> DataFrame:
    """Build packets per range of ``range_size`` buckets and spread each range over its partitions."""

    def pack(batches: Batches) -> Iterator[zip]:
        for payload in _build_blocks(reader(batches)):
            yield zip(*_build_packets(payload, range_size, num_buckets))

    packets = map_batches(df, pack, "first_bucket long, places binary, data binary")
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_bucket = col("first_bucket") + pmod(xxhash64("places"), range_size)
    shuffled = packets.repartitionById(
        num_partitions, floor(salted_bucket / num_buckets * num_partitions).cast("int")
    )
    return shuffled.sortWithinPartitions("first_bucket", "places")


def _build_blocks(payloads: Iterable[Cargo]) -> Iterator[Cargo]:
    """Buffer pieces into blocks and replace the duplicates within each block with spans."""
    buffer, buffered_bytes = [], 0
    for payload in payloads:
        if isinstance(payload, np.ndarray):
            yield payload
        elif len(payload):
            buffer.append(payload)
            buffered_bytes += payload["data"].nbytes
        if buffered_bytes >= BLOCK_BYTES:
            yield from deduplicate_pieces(buffer)
            buffered_bytes = 0
    if buffer:
        yield from deduplicate_pieces(buffer)


def _build_packets(
    payload: Cargo, range_size: int, num_buckets: int
) -> Iterator[tuple]:
    """Yield one compressed row per bucket range. Spans go to an arbitrary bucket with null data."""
    compress = zstandard.ZstdCompressor(level=1).compress

    def encode_positions(spans: np.ndarray, bucket: np.ndarray) -> bytes:
        doc_id, start, end = spans
        values = np.concatenate(
            [doc_id[:1], np.diff(doc_id), start, end - start, bucket]
        )
        # Transposing small integers into byte planes gives long runs of zeros, which compress well.
        return compress(values.view(np.uint8).reshape(-1, 8).T.tobytes())

    if isinstance(payload, np.ndarray):
        yield int(payload.sum()) % num_buckets, encode_positions(
            payload, np.zeros_like(payload[0])
        ), None
        return
    digit, bucket_offset = np.divmod(payload["bucket"].to_numpy(), range_size)
    spans = pieces_to_spans(payload)
    order = np.argsort(digit, kind="stable")
    for rows in np.split(order, np.flatnonzero(run_start_mask(digit[order]))[1:]):
        data, _ = flatten_bytes(payload["data"].take(rows))
        yield int(digit[rows[0]]) * range_size, encode_positions(
            spans[:, rows], bucket_offset[rows]
        ), compress(data)
