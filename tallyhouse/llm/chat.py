"""Format conversations with a black-box chat template: any function from turns to text.

The template is applied to successive prefixes of a conversation, and a turn's span is the text it appends to the
previous output. If an output does not start with the previous one, the template has rewritten history (for example, by
dropping the reasoning from earlier responses), and earlier spans are not valid in the new output.
"""

import hashlib
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm import chat_template
from tallyhouse.llm.chat_template import Turn
from tallyhouse.llm.tasks import Batches, map_batches, sanitize_text
from tallyhouse.operators.ranking import rank_range_partitioned
from tallyhouse.runtime import broadcast_if_small, checkpoint_to_parquet

Template = Callable[[Sequence[Turn]], str]

_FORMATTED_SCHEMA = """
    conv_id bigint, first_turn bigint, text string, rewrites_history boolean,
    turns array<struct<role: string, start: bigint, end: bigint, text_start: bigint, text_end: bigint, loss: boolean>>
"""
_PARSED_SCHEMA = "conv_id bigint, first_turn bigint, n_turns bigint, turns string, loss string, formatted_chars bigint"
_DIGESTS_SCHEMA = """
    conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint
"""
_ROWS_PER_BATCH = 256

# Two private-use characters, which have no special meaning in any template.
_SENTINELS = (chr(0xE000), chr(0xE001))


def format_conversations(
    turns: DataFrame,
    template: Template = chat_template.render,
    *,
    loss_roles: Collection[str] = ("assistant",),
    turn_local: bool = False,
    part_turns: int = 32,
    context_turns: int = 2,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``, and locate every turn in the output.

    Each conversation produces one or more rows, ordered by the zero-based ``first_turn``. Each row has a ``text`` and,
    per turn, the code point spans of the full turn and its content, and whether the content is in the ``loss`` mask.
    A row continues the previous one unless ``rewrites_history`` is set, in which case it starts with the re-rendered
    history, excluded from the loss. A turn therefore contributes to the loss only once, in its original context.

    By default, the template receives the full prefixes of a conversation in a single task, at a cost quadratic in its
    length. Set ``turn_local`` if the template never rewrites history and its output for a turn depends only on that
    turn and the preceding ``context_turns``; the default template is always treated as turn-local. Long conversations
    are then rendered across tasks in parts of ``part_turns`` turns. A rewrite in a part without the full history
    raises an error.

    Null roles and texts are treated as empty, null turn numbers sort last, ties are broken by role and text, and
    duplicate rows become repeated turns. Rows with a null ``conv_id`` form one conversation. Empty input yields no rows.
    """
    if not 0 < context_turns <= part_turns:
        raise ValueError("context_turns must be from 1 to part_turns.")

    def render_parts(parts: Iterable[dict]) -> Iterator[dict]:
        for part in parts:
            input_turns = [Turn(turn["role"], turn["text"]) for turn in part["turns"]]
            for row in locate_turns(
                template,
                input_turns,
                n_context := context_turns if part["part"] else 0,
                loss_roles,
            ):
                if n_context and row["rewrites_history"]:
                    raise ValueError(
                        "A template that rewrites history is not turn_local."
                    )
                first_turn = part["part"] * part_turns - n_context + row["first_turn"]
                yield row | {
                    "conv_id": part["key"]["conv_id"],
                    "first_turn": first_turn,
                }

    sanitized_df = turns.select(
        struct("conv_id").alias("key"),
        isnull("turn").alias("unnumbered"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    part_size = part_turns if turn_local or template is chat_template.render else None
    return _map_records(
        _parts(sanitized_df, part_size, context_turns), render_parts, _FORMATTED_SCHEMA
    )


def locate_turns(
    template: Template,
    turns: Sequence[Turn],
    context_turns: int,
    loss_roles: Collection[str],
) -> list[dict]:
    """Return ``format_conversations`` rows, without ``conv_id``, for the turns after the first ``context_turns``."""
    prev_output = template(turns[:context_turns]) if context_turns else ""
    rows, base_offset = [], len(prev_output)
    for turn_idx in range(context_turns, len(turns)):
        role, output = turns[turn_idx].role, template(turns[: turn_idx + 1])
        probe_a, probe_b = (
            template([*turns[:turn_idx], Turn(role, sentinel)])
            for sentinel in _SENTINELS
        )
        prefix_len = _common_prefix_length(probe_a, probe_b)
        suffix_len = _common_prefix_length(
            probe_a[prefix_len:][::-1], probe_b[prefix_len:][::-1]
        )
        text_start = _common_prefix_length(probe_a[:prefix_len], output)
        text_end = len(output) - _common_prefix_length(
            probe_a[len(probe_a) - suffix_len :][::-1], output[text_start:][::-1]
        )

        rewritten = not output.startswith(prev_output)
        if rewritten or not rows:
            base_offset = 0 if rewritten else base_offset
            rows.append(
                {"first_turn": turn_idx, "rewrites_history": rewritten, "turns": []}
            )
        # After a rewrite, the turn's opening delimiter is indistinguishable from the preceding history.
        start = text_start if rewritten else len(prev_output)
        offsets = {
            "start": start,
            "end": len(output),
            "text_start": text_start,
            "text_end": text_end,
        }
        relative_offsets = {
            name: max(offset, start) - base_offset for name, offset in offsets.items()
        }
        rows[-1]["turns"].append(
            {"role": role, **relative_offsets, "loss": role in loss_roles}
        )
        rows[-1]["text"], prev_output = output[base_offset:], output
    return rows


def conversation_digests(formatted_df: DataFrame) -> DataFrame:
    """Parse conversations rendered with the default template and compute the sizes and digests of each.

    ``turns_sha256`` hashes each turn's role and text, both newline-terminated. ``loss_sha256`` hashes the unescaped
    text in the loss mask. Parts are parsed in parallel, then hashed in order because SHA-256 is sequential.
    """

    def parse_parts(rows: Iterable[dict]) -> Iterator[dict]:
        for row in rows:
            turns = chat_template.parse_turns(row["text"])
            loss_texts = (
                row["text"][turn["text_start"] : turn["text_end"]]
                for turn in row["turns"]
                if turn["loss"]
            )
            yield row | {
                "n_turns": len(turns),
                "turns": "".join(f"{role}\n{text}\n" for role, text in turns),
                "loss": "".join(map(chat_template.unescape, loss_texts)),
                "formatted_chars": len(row["text"]),
            }

    def compute_digests(rows: Iterable[dict]) -> Iterator[dict]:
        for conv_id, parts in groupby(rows, itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = 0
            loss_chars = 0
            formatted_chars = 0
            for part in parts:
                turns_hash.update(part["turns"].encode())
                loss_hash.update(part["loss"].encode())
                n_turns += part["n_turns"]
                loss_chars += len(part["loss"])
                formatted_chars += part["formatted_chars"]
            sizes = {
                "n_turns": n_turns,
                "loss_chars": loss_chars,
                "formatted_chars": formatted_chars,
            }
            yield {
                "conv_id": conv_id,
                "turns_sha256": turns_hash.hexdigest(),
                "loss_sha256": loss_hash.hexdigest(),
                **sizes,
            }

    parts = _map_records(formatted_df, parse_parts, _PARSED_SCHEMA)
    return _map_records(
        parts.repartition("conv_id").sortWithinPartitions("conv_id", "first_turn"),
        compute_digests,
        _DIGESTS_SCHEMA,
    )


def _parts(df: DataFrame, part_size: int | None, context_turns: int) -> DataFrame:
    """Group each conversation into parts of ordered ``turns``, each prefixed with its context turns.

    A ``part_size`` of None gives one part per conversation. Otherwise turns are counted first: most conversations fit
    in one part and need a single shuffle, so only the longer ones have to be ranked.
    """
    sort_cols = ["unnumbered", "turn", "role", "text"]
    sorted_turns = sort_array(collect_list(struct(*sort_cols))).alias("turns")
    if part_size is None:
        return df.groupBy("key").agg(lit(0).alias("part"), sorted_turns)
    long_keys_df = broadcast_if_small(
        df.groupBy("key").count().where(col("count") > part_size)
    )
    single_part_df = (
        df.join(long_keys_df, "key", "left_anti")
        .groupBy("key")
        .agg(lit(0).alias("part"), sorted_turns)
    )

    # A unique row ID avoids skew by letting identical rows span multiple range partitions.
    long_df = checkpoint_to_parquet(
        df.join(long_keys_df, "key", "left_semi").withColumn(
            "row", monotonically_increasing_id()
        )
    )
    part_ids = expr(
        f"sequence((place - 1) DIV {part_size}, (place - 1 + {context_turns}) DIV {part_size})"
    )
    ranked_df = rank_range_partitioned(
        long_df, [*sort_cols, "row"], ["key"]
    ).withColumn("part", explode(part_ids))
    return single_part_df.unionByName(
        ranked_df.groupBy("key", "part").agg(sorted_turns)
    )


def _common_prefix_length(left: str, right: str) -> int:
    """Return the length of the longest common prefix."""
    length = min(len(left), len(right))
    if left[:length] == right[:length]:
        return length
    a, b = (
        np.frombuffer(text[:length].encode("utf-32-le"), np.uint32)
        for text in (left, right)
    )
    return int((a != b).argmax())


def _map_records(
    df: DataFrame, func: Callable[[Iterable[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition through ``func`` as dictionaries, since templates operate on Python objects."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Batches) -> Batches:
        slices = (
            batch.slice(start, _ROWS_PER_BATCH)
            for batch in batches
            for start in range(0, len(batch), _ROWS_PER_BATCH)
        )
        results = func(record for batch in slices for record in batch.to_pylist())
        while records := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return map_batches(df, process_batches, schema)
