"""Audit formatted windows to verify that no turn is lost and no training target is duplicated."""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower
from pyspark.sql.types import StructType

from postpulse.llm.chat import parse_turns, unescape
from postpulse.llm.documents import Batches, map_batches, iter_rows
from postpulse.storage import materialize

_MAX_BUFFERED_WINDOWS = 512
_INPUT_COLUMNS = (
    "conv_id",
    "conv_turns",
    "first_turn",
    "context_turns",
    "text",
    "loss_spans",
)
_AUDIT_COLUMNS = (
    "n_turns long, turns_sha256 binary, loss_chars long, loss_sha256 binary,"
    " formatted_chars long, n_windows long"
)

# Either a conversation's audit result, or a window deferred to the second pass.
type _Outcome = tuple[tuple, None] | tuple[None, dict]


def audit_windows(windows: DataFrame) -> DataFrame:
    """Return one audit row per ``conv_id``, using only the windows from ``format_chats``.

    ``n_turns`` and ``turns_sha256`` cover the role and the text of each turn, both followed by a
    newline, excluding turns repeated as context. ``loss_chars`` and ``loss_sha256`` cover all
    unescaped text under the loss mask. ``formatted_chars`` and ``n_windows`` measure the output.

    Windows may arrive in any order. A conversation whose windows are contiguous in a partition and
    fit in the buffer is audited map-side. Only the rest are shuffled: digests must be computed in
    order, so each of those conversations is streamed through a single task.
    """
    first_pass = materialize(
        _map_conversations(windows.select(*_INPUT_COLUMNS), _audit_if_complete)
    )
    deferred = first_pass.filter(col("audit").isNull()).select("window.*")
    sorted_windows = deferred.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return (
        first_pass.filter(col("audit").isNotNull())
        .union(
            _map_conversations(
                sorted_windows, lambda group: [(_compute_digests(group), None)]
            )
        )
        .select("conv_id", "audit.*")
        .withColumns(
            {name: lower(F.hex(name)) for name in ("turns_sha256", "loss_sha256")}
        )
    )


def _map_conversations(
    windows: DataFrame, func: Callable[[Iterator[dict]], Iterable[_Outcome]]
) -> DataFrame:
    """Apply ``func`` to each run of equal ``conv_id``, producing ``audit`` and ``window``."""

    def process_partition(batches: Batches) -> Iterator[zip]:
        groups = groupby(iter_rows(batches, "text"), itemgetter("conv_id"))
        outcomes = (
            (conv_id, *outcome) for conv_id, group in groups for outcome in func(group)
        )
        return (zip(*chunk) for chunk in batched(outcomes, _MAX_BUFFERED_WINDOWS))

    schema = StructType([windows.schema["conv_id"]])
    schema.add("audit", StructType.fromDDL(_AUDIT_COLUMNS)).add(
        "window", windows.schema
    )
    return map_batches(windows, process_partition, schema.toNullable())


def _audit_if_complete(windows: Iterator[dict]) -> Iterator[_Outcome]:
    for chunk in batched(windows, _MAX_BUFFERED_WINDOWS):
        n_turns, *metrics = _compute_digests(
            sorted(chunk, key=itemgetter("first_turn"))
        )
        if n_turns == chunk[0]["conv_turns"]:
            yield (n_turns, *metrics), None
        else:
            yield from ((None, window) for window in chunk)


def _compute_digests(windows: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_windows = 0
    for window in windows:
        for role, text in parse_turns(window["text"])[window["context_turns"] :]:
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in window["loss_spans"]:
            target = unescape(window["text"][span["start"] : span["end"]])
            loss_hash.update(target.encode())
            loss_chars += len(target)
        formatted_chars += len(window["text"])
        n_windows += 1
    return (
        n_turns,
        turns_hash.digest(),
        loss_chars,
        loss_hash.digest(),
        formatted_chars,
        n_windows,
    )
