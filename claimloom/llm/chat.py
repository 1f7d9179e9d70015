"""Format conversations for training with vectorized, column-wise byte copies.

Each turn has five segments: a header, a role name and its terminator (both empty for roles defined in the template),
the content and a footer. One cumulative sum over their lengths gives all offsets, and each of the five columns is
then scattered into a single preallocated Arrow buffer. This avoids creating a Python string per turn.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property, partial
from hashlib import sha256
from itertools import groupby, islice, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
)

from claimloom.llm.tasks import (
    Arrays,
    arrow_schema,
    to_record_batch,
    to_list_array,
    ship_package,
    slice_by_bytes,
)
from claimloom.llm.words import ranges
from claimloom.operators.joins import broadcast_if_small
from claimloom.operators.ordered import running_sum, scan
from claimloom.scratch import materialize, materialize_with_metrics

PART_BYTES = 1 << 22

# Estimated memory overhead per turn (excluding its text), and size of a conversation id in a broadcast table.
_TURN_BYTES = 64
_ID_BYTES = 48

_FORMATTED_SCHEMA = "conv_id long, part long, whole boolean, n_turns long, text string, loss_spans array<struct<start: int, end: int>>"
_DIGESTS_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _instruction_markers() -> dict[str, tuple[str, str]]:
    return {
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("<s>", "</s>"),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings that delimit each role's turns, and the roles included in the training loss.

    A role not in `markers` is written by name between the first two strings of `other`; the third ends its
    turn. A control string inside a text is escaped by inserting a backslash after its first character, even if
    it already has backslashes there. Escaping is reversible and leaves all other text unchanged.
    """

    markers: dict[str, tuple[str, str]] = field(default_factory=_instruction_markers)
    other: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "</s>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if len(
            {self.other[0], *(header for header, _ in self.markers.values())}
        ) <= len(self.markers):
            raise ValueError("every role needs a header of its own")
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "control strings need two characters or more, and no backslash"
            )
        for outer, inner in product(self.controls, repeat=2):
            suffixes = [
                outer[start:] for start in range(int(outer == inner), len(outer))
            ]
            if any(
                suffix.startswith(inner) or inner.startswith(suffix)
                for suffix in suffixes
            ):
                raise ValueError(
                    f"the control string {inner!r} can begin within {outer!r}"
                )

    @cached_property
    def controls(self) -> list[str]:
        """All distinct control strings, sorted."""
        return sorted(
            {
                *self.other,
                *(marker for pair in self.markers.values() for marker in pair),
            }
        )

    def escape(self, texts: pa.Array) -> pa.Array:
        """Escape every control string in `texts`."""
        for control in self.controls:
            pattern = rf"({re.escape(control[0])})(\\*{re.escape(control[1:])})"
            texts = pc.replace_substring_regex(texts, pattern, r"\1\\\2")
        return texts

    def unescape(self, text: str) -> str:
        """Reverse `escape` to restore the original text."""
        if "\\" in text:
            for control in self.controls:
                text = re.sub(
                    rf"({re.escape(control[0])})\\(\\*{re.escape(control[1:])})",
                    r"\1\2",
                    text,
                )
        return text

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Split on the control strings and yield each turn's role and unescaped text."""
        roles = {header: role for role, (header, _) in self.markers.items()}
        segments = re.split(f"({'|'.join(map(re.escape, self.controls))})", formatted)
        marker_text_pairs = zip(segments[1::2], map(self.unescape, segments[2::2]))
        for header, text in marker_text_pairs:
            yield (
                (roles[header], text)
                if header in roles
                else (text, next(marker_text_pairs)[1])
            )
            next(marker_text_pairs)


def _scatter(
    target: np.ndarray, starts: np.ndarray, values: pa.LargeStringArray
) -> None:
    """Copy each value's bytes into `target` at its offset in `starts`.

    Only the last value of a slice can be large, so it is copied directly, without an index array.
    """
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :]
    source = np.frombuffer(data or b"", np.uint8)
    for rows in slice_by_bytes(values):
        first, last = rows.start, rows.stop - 1
        lengths = np.diff(offsets[first : last + 2])
        target[ranges(starts[first:last], lengths[:-1])] = source[
            offsets[first] : offsets[last]
        ]
        target[starts[last] : starts[last] + lengths[-1]] = source[
            offsets[last] : offsets[last + 1]
        ]


def _build_segments(
    template: ChatTemplate, roles: pa.Array, texts: pa.Array
) -> list[pa.LargeStringArray]:
    """Build the five segment columns: header, role name, role name terminator, content and footer."""
    role_index = pc.index_in(roles, pa.array(template.markers, roles.type))
    delimiters = [
        *((header, "", footer) for header, footer in template.markers.values()),
        template.other,
    ]
    header, name_end, footer = (
        pa.array(part).take(role_index.fill_null(len(template.markers)))
        for part in zip(*delimiters)
    )
    name = template.escape(pc.if_else(role_index.is_null(), roles, ""))
    return [
        column.cast(pa.large_string())
        for column in (header, name, name_end, template.escape(texts), footer)
    ]


def _format_batch(template: ChatTemplate, batch: pa.RecordBatch) -> Arrays:
    turns = batch["turns"].flatten()
    turn_counts = batch["turns"].value_lengths().to_numpy()
    columns = _build_segments(template, turns.field("role"), turns.field("text"))
    stride = len(columns)

    def compute_offsets(length_func) -> np.ndarray:
        return np.append(
            0, np.cumsum(np.column_stack([length_func(column) for column in columns]))
        )

    byte_offsets = compute_offsets(pc.binary_length)
    char_offsets = compute_offsets(pc.utf8_length)
    buffer = pa.allocate_buffer(int(byte_offsets[-1]))
    for i, column in enumerate(columns):
        _scatter(np.frombuffer(buffer, np.uint8), byte_offsets[i:-1:stride], column)
    first_segments = np.append(0, np.cumsum(turn_counts)) * stride
    text = pa.LargeStringArray.from_buffers(
        len(batch), pa.py_buffer(byte_offsets[first_segments]), buffer
    )

    loss_turns = np.flatnonzero(
        pc.is_in(turns.field("role"), pa.array(template.trained_roles, pa.string()))
    )
    row_indices = np.repeat(np.arange(len(batch)), turn_counts)[loss_turns]
    footers = (loss_turns + 1) * stride - 1
    row_starts = char_offsets[first_segments[row_indices]]
    spans = to_list_array(
        row_indices,
        len(batch),
        start=char_offsets[footers - 1] - row_starts,
        end=char_offsets[footers] - row_starts,
    )
    passthrough_columns = {name: batch[name] for name in ("conv_id", "part", "whole")}
    return passthrough_columns | {
        "n_turns": turn_counts,
        "text": text,
        "loss_spans": spans,
    }


def _assign_parts(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Add each turn's `part` number and a `whole` flag for unsplit conversations. Only oversized ones are sorted."""
    size = (octet_length("entry.text") + _TURN_BYTES).cast("long")
    conv_sizes = turns.groupBy(col("conv_id").alias("long_id")).agg(
        F.sum(size).alias("bytes")
    )
    oversized_ids, metrics = materialize_with_metrics(
        conv_sizes.filter(col("bytes") > part_bytes), rows=count("*")
    )
    unsplit_columns = {"part": lit(0).cast("long"), "whole": lit(True)}
    if not metrics["rows"]:
        return turns.withColumns(unsplit_columns)

    oversized_ids = broadcast_if_small(
        oversized_ids.select("long_id"), metrics["rows"] * _ID_BYTES
    )
    join_condition = col("conv_id").eqNullSafe(col("long_id"))
    # Duplicate turns can go in any order. A unique id breaks ties, so that they can also be spread across tasks.
    numbered = turns.join(oversized_ids, join_condition, "left_semi").withColumn(
        "copy", monotonically_increasing_id()
    )
    ordered = scan(
        materialize(numbered), ["conv_id"], ["entry", "copy"], reached=running_sum(size)
    )
    part = floor((col("reached") - size) / part_bytes)
    split_turns = ordered.select(
        "conv_id", "entry", part.alias("part"), lit(False).alias("whole")
    )
    return (
        turns.join(oversized_ids, join_condition, "left_anti")
        .withColumns(unsplit_columns)
        .unionByName(split_turns)
    )


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` into each conversation's `text` and `loss_spans`.

    Spans are zero-based code point offsets covering the escaped text of the trained roles. Turns are ordered by
    `turn` (nulls last), then role and text; duplicate rows are kept. A null role or text is treated as empty, and
    rows with a null `conv_id` form one conversation. A conversation larger than `part_bytes` has `whole` set to
    false and is split into rows at turn boundaries; concatenating their texts in `part` order restores it.
    """
    ship_package(turns.sparkSession)
    filled = [coalesce(name, lit("")).alias(name) for name in ("role", "text")]
    entry = struct(col("turn").isNull().alias("unnumbered"), "turn", *filled).alias(
        "entry"
    )
    parts = _assign_parts(turns.select("conv_id", entry), part_bytes).groupBy(
        "conv_id", "part", "whole"
    )
    schema = arrow_schema(_FORMATTED_SCHEMA)
    return parts.agg(sort_array(collect_list("entry")).alias("turns")).mapInArrow(
        lambda batches: (
            to_record_batch(_format_batch(template, batch), schema) for batch in batches
        ),
        _FORMATTED_SCHEMA,
    )


def _digest_conversation(
    template: ChatTemplate, conv_id: int | None, parts: Iterator[dict]
) -> dict:
    turns_hash = sha256()
    loss_hash = sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for part in parts:
        for role, text in template.parse(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = template.unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
        formatted_chars += len(part["text"])
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }


def _digest_batches(
    template: ChatTemplate, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
):
    parts = (
        part
        for batch in batches
        for rows in slice_by_bytes(batch["text"])
        for part in batch[rows].to_pylist()
    )
    digests = (
        _digest_conversation(template, *conversation)
        for conversation in groupby(parts, itemgetter("conv_id"))
    )
    while rows := list(islice(digests, 10_000)):
        yield pa.RecordBatch.from_pylist(rows, schema)


def compute_chat_digests(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute one row of digests per `conv_id` from stored `format_chats` output, to validate it against its source.

    `turns_sha256` hashes the role and text, each followed by a newline, of all `n_turns` parsed turns.
    `loss_chars` and `loss_sha256` cover the unescaped text within the loss spans. The parts of a split
    conversation are hashed incrementally, one at a time.
    """
    ship_package(formatted.sparkSession)
    digest_func = partial(_digest_batches, template, arrow_schema(_DIGESTS_SCHEMA))
    split_chats = (
        formatted.filter(~col("whole"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return (
        formatted.filter("whole")
        .mapInArrow(digest_func, _DIGESTS_SCHEMA)
        .union(split_chats.mapInArrow(digest_func, _DIGESTS_SCHEMA))
    )
