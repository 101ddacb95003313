"""Format conversations as training windows that fit a token budget.

Prefix sums of the turns' token counts determine how many whole turns fit in a window. Each window
starts with the conversation's system turn and recent history. These repeated turns are context
only: each assistant message is a training target in exactly one window.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import accumulate, batched
from typing import NamedTuple
from urllib.parse import quote, unquote

import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    least,
    lit,
    make_valid_utf8,
    sequence,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from postpulse.llm.documents import Batches, map_batches, text_or_empty
from postpulse.llm.vocabulary import PRETOKENIZE_PATTERN, read_vocabulary
from postpulse.operators.ordering import with_row_numbers

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_TURN_PATTERN = re.compile(
    rf"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)
# BPE merging is quadratic in word length, so encode text in chunks of bounded size.
_ENCODE_CHUNK_PATTERN = re.compile(r".{1,2000}(?= \S|\Z)|.{2000}", re.DOTALL)
_WINDOWS_PER_BATCH = 256
_WINDOW_COLUMNS = (
    "conv_turns long, first_turn long, context_turns int, text string,"
    " loss_spans array<struct<start: int, end: int>>,"
    " token_ids array<int>, loss_mask array<boolean>, over_budget boolean"
)


class _Turn(NamedTuple):
    """A formatted turn. The target ranges are empty for non-assistant turns."""

    text: str
    token_ids: list[int]
    target_chars: range
    target_tokens: range


def format_chats(
    turns: DataFrame,
    budget: int = 2048,
    *,
    history_turns: int = 2,
    section_turns: int = 1024,
    vocabulary_path: str | None = None,
) -> DataFrame:
    """Split conversations, given as ``conv_id``, ``turn``, ``role`` and ``text``, into windows.

    A window has at most ``budget`` tokens. It repeats the leading system turn, if any, and up to
    ``history_turns`` previous turns within half of the remaining budget. A new window also starts
    every ``section_turns`` turns, so very long conversations can be processed in parallel.

    Returns one row per window: ``conv_id``; ``conv_turns``, the conversation's turn count;
    ``first_turn``, the zero-based index of the first new turn; ``context_turns``, the number of
    repeated turns before it; the formatted ``text`` with its targets' code point ranges in
    ``loss_spans``; and their tokenized equivalents, ``token_ids`` and ``loss_mask``. The turn
    markers use the next two ids after the vocabulary. A turn that exceeds the budget is never
    truncated: it gets its own window, flagged ``over_budget``.

    Null texts and roles are treated as empty. Turns are ordered by ``turn`` (nulls last), then by
    role and text, and are not deduplicated. Null is a valid ``conv_id``, other columns are ignored,
    and empty input returns no rows.
    """
    if budget < 1 or not 0 <= history_turns < section_turns:
        raise ValueError(
            "the budget must be positive, and the history shorter than a section"
        )
    vocabulary = read_vocabulary(vocabulary_path)
    template = turns.sparkSession.sparkContext.broadcast(_ChatTemplate(vocabulary))

    def build_section_windows(section: list[dict]) -> Iterator[tuple]:
        formatted = [
            template.value.format(turn["role"], turn["text"]) for turn in section
        ]
        for context, new in plan_windows(
            [len(turn.token_ids) for turn in formatted],
            budget,
            history_turns,
            has_system=section[0]["place"] == 0 and section[0]["role"] == "system",
            start=sum(turn["is_context"] for turn in section),
        ):
            text, spans, ids, mask = _assemble_window(formatted, context, new)
            yield section[new[0]]["place"], len(context), text, spans, ids, mask, len(
                ids
            ) > budget

    def build_windows(batches: Batches) -> Iterator[zip]:
        sections = (row.as_py() for batch in batches for row in batch.to_struct_array())
        rows = (
            (section["conv_id"], section["group_size"], *window)
            for section in sections
            for window in build_section_windows(section["turns"])
        )
        return (zip(*chunk) for chunk in batched(rows, _WINDOWS_PER_BATCH))

    schema = StructType([turns.schema["conv_id"], *StructType.fromDDL(_WINDOW_COLUMNS)])
    return map_batches(
        _split_into_sections(turns, history_turns, section_turns), build_windows, schema
    )


def plan_windows(
    token_counts: Sequence[int],
    budget: int,
    history_turns: int,
    *,
    has_system: bool,
    start: int = 0,
) -> Iterator[tuple[list[int], range]]:
    """Yield each window's context and new turn indices, given per-turn ``token_counts``."""
    offsets = list(accumulate(token_counts, initial=0))
    n_system = int(has_system)
    capacity = budget - offsets[n_system]
    while start < len(token_counts):
        first_new = min(max(start, n_system), len(token_counts) - 1)
        min_offset = max(
            offsets[first_new + 1] - capacity, offsets[first_new] - capacity // 2
        )
        history_start = max(
            first_new - history_turns, n_system, bisect_left(offsets, min_offset)
        )
        history_start = min(history_start, first_new)
        end = max(
            bisect_right(offsets, offsets[history_start] + capacity) - 1, first_new + 1
        )
        yield [*range(min(n_system, start)), *range(history_start, start)], range(
            start, end
        )
        start = end


def escape(text: str) -> str:
    """Insert a backslash inside every ``<|``, including those that are already escaped."""
    return re.sub(r"<(?=\\*\|)", r"<\\", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"<\\(?=\\*\|)", "<", text)


def parse_turns(window_text: str) -> list[tuple[str, str]]:
    """Parse a window into the original role and text of each turn."""
    return [
        (unquote(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(window_text)
    ]


def _split_into_sections(
    turns: DataFrame, history_turns: int, section_turns: int
) -> DataFrame:
    """Group each conversation's ``turns`` into sections, each prefixed with its context turns."""
    role = coalesce(col("role").cast("string"), lit(""))
    normalized = turns.select(
        "conv_id",
        "turn",
        make_valid_utf8(role).alias("role"),
        make_valid_utf8(text_or_empty()).alias("text"),
    )
    index = col("row_number") - 1
    last_index = col("group_size") - 1
    is_system = (index == 0) & (col("role") == "system")
    context_end = when(is_system, last_index).otherwise(
        least(index + history_turns, last_index)
    )
    section = explode(
        sequence(floor(index / section_turns), floor(context_end / section_turns))
    )
    is_context = index < col("section") * section_turns
    turn = struct(index.alias("place"), is_context.alias("is_context"), "role", "text")

    # Only hot conversation keys are shuffled here. Every other one is already in one partition.
    def collect_sections(numbered: DataFrame) -> DataFrame:
        return (
            numbered.withColumn("section", section)
            .groupBy("conv_id", "group_size", "section")
            .agg(sort_array(collect_list(turn)).alias("turns"))
        )

    return with_row_numbers(
        normalized,
        [asc_nulls_last("turn"), "role", "text"],
        ["conv_id"],
        collect_sections,
    )


class _ChatTemplate:
    """Formats and tokenizes turns. Input text can never encode to a turn marker's token id."""

    def __init__(self, vocabulary: dict[bytes, int]) -> None:
        self._vocabulary = vocabulary
        self._start_id = max(vocabulary.values()) + 1

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "chat",
            pat_str=PRETOKENIZE_PATTERN,
            mergeable_ranks=self._vocabulary,
            special_tokens={},
        )

    def format(self, role: str, text: str) -> _Turn:
        header, body = f"{quote(role)}\n", escape(text)
        header_ids = [self._start_id, *self._encode(header)]
        body_ids = self._encode(body)
        body_start = len(TURN_START + header)
        is_target = role == "assistant"
        return _Turn(
            f"{TURN_START}{header}{body}{TURN_END}\n",
            [*header_ids, *body_ids, self._start_id + 1, self._vocabulary[b"\n"]],
            range(body_start, body_start + len(body) * is_target),
            range(len(header_ids), len(header_ids) + len(body_ids) * is_target),
        )

    def _encode(self, text: str) -> list[int]:
        chunks = _ENCODE_CHUNK_PATTERN.findall(text)
        return [
            token for chunk in chunks for token in self._encoding.encode_ordinary(chunk)
        ]


def _assemble_window(
    turns: list[_Turn], context: list[int], new: range
) -> tuple[str, list, list, list]:
    texts = []
    spans = []
    ids = []
    mask = []
    offset = 0
    for index in [*context, *new]:
        turn = turns[index]
        turn_mask = [False] * len(turn.token_ids)
        if index in new and turn.target_chars:
            spans.append(
                (offset + turn.target_chars.start, offset + turn.target_chars.stop)
            )
            targets = turn.target_tokens
            turn_mask[targets.start : targets.stop] = [True] * len(targets)
        texts.append(turn.text)
        ids += turn.token_ids
        mask += turn_mask
        offset += len(turn.text)
    return "".join(texts), spans, ids, mask
