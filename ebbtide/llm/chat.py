"""Format conversations as training windows that fit a token budget.

A window is a span of whole turns. Each window after the first in a conversation repeats the system
turn and some recent history as context for its replies. Repeated replies are excluded from the
loss mask, so every reply contributes to the loss exactly once.

Spark computes a running token count over each conversation's turns. These prefix sums split the
conversation into *sections* of a few dozen windows, and context turns are replicated to every
section that may need them. Within a section, window boundaries are found by binary search on the
prefix sums. A task therefore buffers at most one section, and long conversations are formatted in
parallel.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, batched, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.chat_template import ChatTemplate
from ebbtide.llm.text import iter_chunks, lengths_to_offsets, text_or_empty
from ebbtide.llm.tokenizing import TextEncoder
from ebbtide.operators.ordering import group_sum, row_number, running_sum, sort_groups
from ebbtide.operators.skew import hot_keys
from ebbtide.tasks import map_batches, ship_library

SYSTEM = "system"

_WINDOWS_PER_BATCH = 256
_WINDOW_TYPES = {
    "conv_id": "long",
    "first_turn": "long",
    "n_turns": "int",
    "n_repeated": "int",
    "n_tokens": "long",
    "text": "string",
    "loss_spans": "array<struct<start: long, end: long>>",
    "is_last": "boolean",
}


@dataclass(frozen=True)
class WindowBudget:
    """Size limits for a training window.

    Attributes:
        tokens: maximum window length, counting each template marker as one token.
        history_turns, history_tokens: limits on repeated history, excluding the system turn.
        section_windows: section size as a multiple of ``tokens``. Each section starts a new window.
    """

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    section_windows: int = 64

    def __post_init__(self):
        if min(self.tokens, self.section_windows) < 1 or self.history_turns < 0:
            raise ValueError(f"A budget needs room for something: {self}")
        if not 0 <= self.history_tokens <= self.tokens:
            raise ValueError(f"The history must fit into a window: {self}")


class _Turn(NamedTuple):
    conv_id: int | None
    section: int
    position: int
    is_new: bool
    is_last: bool
    tokens: int
    role: str
    text: str


def format_conversations(
    turns: DataFrame,
    encoder: TextEncoder,
    budget: WindowBudget = WindowBudget(),
    template: ChatTemplate = ChatTemplate(),
    learned_roles: Collection[str] = ("assistant",),
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one row per window.

    Each window has a ``conv_id``, ``text`` and ``n_tokens``. Its first ``n_repeated`` turns are
    context, and the remaining ``n_turns`` are new; ``first_turn`` is the zero-based position of the
    first new turn. ``loss_spans`` holds the code point ranges of new text from ``learned_roles``.
    Where possible, a window ends on a turn from one of these roles, to keep a question with its
    answer. Only a conversation's first turn can be the system turn; later turns with that role are
    treated as regular turns. ``is_last`` marks the final window of a conversation.

    Turns are never truncated: one that does not fit alongside the system turn gets its own window,
    whose ``n_tokens`` exceeds the budget. A null text or role is treated as empty, rows with a null
    id form one conversation, and a null ``turn`` sorts last. Ties in ``turn`` are broken by role
    and then text, and duplicate rows count as separate turns. Empty input gives an empty result,
    and other columns are ignored. The result is independent of input order and partitioning.
    """
    conv_id = F.col("conv_id").cast("long")
    keyed_df = turns.select(
        conv_id,
        F.concat_ws("", conv_id).alias("key"),
        "turn",
        *[text_or_empty(name).alias(name) for name in ("role", "text")],
    )
    ship_library(turns.sparkSession)
    counted_df = keyed_df.withColumn("tokens", _count_turn_tokens(encoder, template))
    order = [F.asc_nulls_last("turn"), "role", "text"]
    # Cap each turn's length at the token budget so that no section is skipped.
    capped_tokens = F.least("tokens", F.lit(budget.tokens))
    cumulative = sort_groups(counted_df, "key", order, hot_keys(keyed_df, "key")).scan(
        number=row_number(),
        through=running_sum(capped_tokens),
        total=group_sum(capped_tokens),
    )

    # The scan has already placed each non-skewed conversation in a single partition.
    section_dfs = [_assign_sections(cumulative.ordinary, capped_tokens, budget)]
    if cumulative.hot is not None:
        hot_df = _assign_sections(cumulative.hot.rows, capped_tokens, budget)
        section_dfs.append(hot_df.repartition("conv_id", "section"))
    formatter = partial(
        _format_window_batches, budget, template, frozenset(learned_roles)
    )
    schema = ", ".join(map(" ".join, _WINDOW_TYPES.items()))
    sorted_dfs = (
        df.sortWithinPartitions("conv_id", "section", "position") for df in section_dfs
    )
    return reduce(
        DataFrame.union, (map_batches(df, formatter, schema) for df in sorted_dfs)
    )


def parse_windows(
    windows: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse each window back into its new ``turns`` and the ``learned`` text in its loss mask."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for chunk in iter_chunks(batches):
            turns, loss_texts = [], []
            for row in chunk.to_pylist():
                turns.append(list(template.turns(row["text"]))[row["n_repeated"] :])
                span_texts = (
                    row["text"][span["start"] : span["end"]]
                    for span in row["loss_spans"]
                )
                loss_texts.append("".join(map(template.unescape, span_texts)))
            yield {name: chunk[name] for name in keys} | {
                "turns": turns,
                "learned": loss_texts,
            }

    keys = ("conv_id", "first_turn", "is_last", "n_chars")
    with_length_df = windows.withColumn("n_chars", F.length("text").cast("long"))
    return map_batches(
        with_length_df.select(*keys, "n_repeated", "text", "loss_spans"),
        parse_batches,
        "conv_id long, first_turn long, is_last boolean, n_chars long, "
        "turns array<struct<role: string, text: string>>, learned string",
    )


def encode_windows(
    windows: DataFrame,
    encoder: TextEncoder,
    control_ids: Mapping[str, int],
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Encode each window as token ``ids`` and a per-token ``loss_mask`` for training.

    ``control_ids`` maps each of the template's ``controls`` to its special token id. Text between
    markers is tokenized separately, so no token crosses a mask boundary and each window has exactly
    ``n_tokens`` tokens. Returns one row per input row, including ``conv_id`` and ``first_turn``,
    without a shuffle.
    """
    if missing := [
        control for control in template.controls if control not in control_ids
    ]:
        raise ValueError(f"These markers have no token id: {missing}")
    keys = ("conv_id", "first_turn")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for chunk in iter_chunks(batches):
            rows = chunk.to_pylist()
            splits = [template.split(row["text"]) for row in rows]
            text_ids = _tokenize_texts(
                encoder, (text for parts in splits for text in parts[::2])
            )
            ids, masks = [], []
            for row, parts in zip(rows, splits):
                tokens = [
                    np.array([control_ids[part]]) if i % 2 else next(text_ids)
                    for i, part in enumerate(parts)
                ]
                # A part is inside a span if an odd number of boundaries lie at or before its start.
                bounds = [
                    span[bound]
                    for span in row["loss_spans"]
                    for bound in ("start", "end")
                ]
                n_bounds = np.searchsorted(
                    bounds, lengths_to_offsets([*map(len, parts)])[:-1], "right"
                )
                ids.append(np.concatenate(tokens, dtype=np.int32))
                masks.append(np.repeat(n_bounds % 2 == 1, [*map(len, tokens)]))
            yield {name: chunk[name] for name in keys} | {
                "ids": ids,
                "loss_mask": masks,
            }

    schema = "conv_id long, first_turn long, ids array<int>, loss_mask array<boolean>"
    return map_batches(
        windows.select(*keys, "text", "loss_spans"), encode_batches, schema
    )


def compute_window_spans(
    offsets: Sequence[int],
    has_loss: Sequence[bool],
    start: int,
    n_pinned: int,
    budget: WindowBudget,
) -> Iterator[tuple[int, int, int]]:
    """Yield each window's history start, first new turn and exclusive end as turn indices.

    ``offsets`` holds the prefix sums of the turns' token counts, starting at 0. Turns before
    ``start`` are context only, and every window includes the first ``n_pinned`` turns.
    """
    capacity = budget.tokens - 1 - offsets[n_pinned]
    n_turns = len(has_loss)
    while start < n_turns:
        body_start = max(start, n_pinned)
        min_end = min(body_start + 1, n_turns)
        cutoff = max(
            offsets[body_start] - budget.history_tokens, offsets[min_end] - capacity
        )
        history = bisect_left(
            offsets,
            cutoff,
            max(body_start - budget.history_turns, n_pinned),
            body_start,
        )
        end = max(bisect_right(offsets, offsets[history] + capacity) - 1, min_end)
        if end < n_turns:
            end = next(
                (stop for stop in range(end, body_start, -1) if has_loss[stop - 1]), end
            )
        yield history, start, end
        start = end


def _count_turn_tokens(encoder: TextEncoder, template: ChatTemplate) -> Column:
    """Return a column with each turn's token count after formatting."""

    def token_lengths(texts: pa.Array) -> np.ndarray:
        escaped = pa.array(map(template.escape, texts.to_pylist()), pa.string())
        encoded = encoder.encode_chunks([pa.record_batch({"text": escaped})])
        return np.concatenate(
            [np.empty(0, int), *(np.diff(offsets) for _, _, offsets in encoded)]
        )

    def count_tokens(turns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        """Count tokens per turn. The EOS token accounts for the marker after a text or role name."""
        for roles, texts in turns:
            tokens = 1 + token_lengths(texts)
            tokens[roles.is_valid().to_numpy(zero_copy_only=False)] += token_lengths(
                roles.drop_null()
            )
            yield pa.array(tokens)

    custom_role = F.when(~F.col("role").isin(list(template.roles)), F.col("role"))
    return F.arrow_udf(count_tokens, "long")(custom_role, "text")


def _tokenize_texts(encoder: TextEncoder, texts: Iterable[str]) -> Iterator[np.ndarray]:
    """Yield each text's token ids, excluding the EOS token."""
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    for _, ids, offsets in encoder.encode_chunks([batch]):
        yield from (ids[start : end - 1] for start, end in pairwise(offsets))


def _assign_sections(df: DataFrame, length: Column, budget: WindowBudget) -> DataFrame:
    """Assign each turn to a section and replicate it to later ones that may need it as context."""

    def section_at(offset: Column) -> Column:
        return F.call_function(
            "div", offset, F.lit(budget.tokens * budget.section_windows)
        )

    start = F.col("through") - length
    last = F.col("total") - 1
    is_system = (F.col("number") == 1) & (F.col("role") == SYSTEM)
    context_end = F.when(is_system, last).otherwise(
        F.least(start + budget.history_tokens, last)
    )
    section = F.explode(F.sequence(section_at(start), section_at(context_end)))
    turn_cols = {
        "position": F.col("number") - 1,
        "is_new": F.col("section") == section_at(start),
        "is_last": F.col("through") == F.col("total"),
    }
    return (
        df.withColumn("section", section).withColumns(turn_cols).select(*_Turn._fields)
    )


def _format_window_batches(
    budget: WindowBudget,
    template: ChatTemplate,
    learned: frozenset,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict]:
    turns = (
        turn
        for chunk in iter_chunks(batches)
        for turn in map(_Turn, *chunk.to_pydict().values())
    )
    windows = (
        window
        for _, section in groupby(turns, lambda turn: (turn.conv_id, turn.section))
        for window in _format_section_windows(list(section), budget, template, learned)
    )
    for batch in batched(windows, _WINDOWS_PER_BATCH):
        yield dict(zip(_WINDOW_TYPES, zip(*batch)))


def _format_section_windows(
    turns: list[_Turn], budget: WindowBudget, template: ChatTemplate, learned: frozenset
) -> Iterator[tuple]:
    offsets = [0, *accumulate(turn.tokens for turn in turns)]
    has_loss = [turn.role in learned for turn in turns]
    n_context = sum(not turn.is_new for turn in turns)
    n_pinned = int(turns[0].position == 0 and turns[0].role == SYSTEM)
    for history, first, end in compute_window_spans(
        offsets, has_loss, n_context, n_pinned, budget
    ):
        turn_indices = [*range(n_pinned), *range(history, end)]
        parts = [template.begin]
        n_chars = len(template.begin)
        spans = []
        for i in turn_indices:
            opener, closer = template.markers(turns[i].role)
            text = template.escape(turns[i].text)
            start = n_chars + len(opener)
            parts += [opener, text, closer]
            n_chars = start + len(text) + len(closer)
            if i >= first and has_loss[i]:
                spans.append(
                    (start, n_chars if template.learn_closers else start + len(text))
                )
        n_tokens = 1 + offsets[n_pinned] + offsets[end] - offsets[history]
        counts = (
            turns[first].position,
            end - first,
            len(turn_indices) - (end - first),
            n_tokens,
        )
        yield turns[first].conv_id, *counts, "".join(parts), spans, turns[
            end - 1
        ].is_last
