"""Format preference pairs for training as a shared prompt and two completions with loss masks.

Turns are rendered in ChatML: `<|im_start|>role`, a newline, the text, `<|im_end|>` and a newline.
The two special tokens use the first ids after the vocabulary, so input text cannot inject them.
Headers and texts are tokenized separately so that mask boundaries never fall inside a token.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, lit, sha2, unhex

from scenevault.llm.fragments import TOKEN_ID_DTYPE, unpack_ids
from scenevault.llm.library_tokenizer import LibraryTokenizer
from scenevault.llm.runtime import share
from scenevault.llm.texts import TextBatch, sanitize_text, to_struct_array
from scenevault.operators.frames import aggregate_by, with_columns
from scenevault.operators.joins import size_checked_join

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TRAINED_ROLE = "assistant"
UNKNOWN_ROLE = "unknown"
TURNS_PER_PART = 1024
SIDES = ("chosen", "rejected")

COMMON_PREFIX_LENGTH_SQL = """int(array_position(
    array_append(zip_with(chosen, rejected, (one, other) -> one <=> other), false), false)) - 1"""
STATUS_SQL = f"""CASE
    WHEN part > fork THEN 'continued'
    WHEN size(chosen) + size(rejected) = 0 THEN 'identical'
    WHEN size(chosen) = 0 OR size(rejected) = 0 THEN 'one_sided'
    WHEN chosen[0].role = '{TRAINED_ROLE}' AND rejected[0].role = '{TRAINED_ROLE}' THEN 'ok'
    ELSE 'prompt_differs' END"""


def format_preferences(
    turns: DataFrame, tokenizer: LibraryTokenizer, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Convert `pair_id, side, turn, role, text` rows into one training row per pair.

    `side` is `chosen` or `rejected`. The longest common prefix of turns, compared by role and text,
    is rendered once as `prompt` and `prompt_ids`; `n_prompt_turns` is its length. The remaining
    turns become `chosen`, `chosen_ids` and `chosen_mask`, and likewise for `rejected`. Masks are
    true for the text and end token of assistant turns. The prompt is excluded from the loss.

    `status` is `ok` if both completions start with an assistant turn; otherwise `identical` (both
    are empty), `one_sided` (one is empty) or `prompt_differs`.

    To bound row size, a pair whose turn numbers reach `turns_per_part` is split into one row per
    range of that many turn numbers. Concatenating each column in `part` order restores the full
    pair. Parts after the one where the sides diverge have the status `continued`.

    Null text defaults to empty, a null role to `unknown`, and a null turn number to 0. Turns with
    the same number are ordered by role and text, and duplicate rows are removed. Rows with a null
    pair id or an invalid side are dropped. Other columns are ignored.
    """
    encode = _make_turn_encoder(turns.sparkSession, tokenizer)
    valid_turns = turns.filter(
        col("pair_id").isNotNull() & col("side").isin(*SIDES)
    ).select(
        "pair_id",
        "side",
        expr("coalesce(turn, 0) AS turn"),
        expr(f"coalesce(turn, 0) div {turns_per_part} AS part"),
        sanitize_text(coalesce("role", lit(UNKNOWN_ROLE))).alias("role"),
        sanitize_text("text").alias("text"),
    )
    # Only these pairs can span multiple parts. Column statistics on `turn` let the scan skip data.
    outside_part_zero = f"turn >= {turns_per_part} OR turn <= -{turns_per_part}"
    long_pair_ids = turns.filter(outside_part_zero).select("pair_id").distinct()
    long_pair_turns = size_checked_join(
        valid_turns, long_pair_ids, ["pair_id"], "left_semi"
    )
    parts = size_checked_join(
        _collect_turns(valid_turns),
        _find_early_divergences(long_pair_turns),
        ["pair_id"],
        "left",
    )
    split_parts = with_columns(
        parts.selectExpr(
            "*", f"IF(part > fork, 0, {COMMON_PREFIX_LENGTH_SQL}) AS n_prompt_turns"
        ),
        prompt="slice(chosen, 1, n_prompt_turns)",
        **{side: f"slice({side}, n_prompt_turns + 1, size({side}))" for side in SIDES},
    )
    return split_parts.select(
        "pair_id",
        "part",
        expr(STATUS_SQL).alias("status"),
        "n_prompt_turns",
        *(_render_turns(name).alias(name) for name in ("prompt", *SIDES)),
        encode("prompt")["ids"].alias("prompt_ids"),
        *(
            encode(side)[name].alias(f"{side}_{name}")
            for side in SIDES
            for name in ("ids", "mask")
        ),
    )


def _collect_turns(turns: DataFrame) -> DataFrame:
    """Collect each side's distinct turns into a sorted array per pair and part."""
    side_aggregations = {side: f"""transform(
            sort_array(collect_set(struct(turn, role, text)) FILTER (WHERE side = '{side}')),
            each -> struct(each.role AS role, each.text AS text))""" for side in SIDES}
    return aggregate_by(turns, ["pair_id", "part"], **side_aggregations)


def _find_early_divergences(turns: DataFrame) -> DataFrame:
    """Return `pair_id, fork` for the few pairs whose sides diverge before their last part."""
    hashed_parts = _collect_turns(turns.withColumn("text", unhex(sha2("text", 256))))
    pairs = aggregate_by(
        hashed_parts,
        ["pair_id"],
        fork="min(part) FILTER (WHERE chosen != rejected)",
        last="max(part)",
    )
    return pairs.filter("fork < last").drop("last")


def _render_turns(turns_column: str) -> Column:
    turn_sql = f"concat('{TURN_START}', each.role, '\\n', each.text, '{TURN_END}\\n')"
    return expr(f"array_join(transform({turns_column}, each -> {turn_sql}), '')")


def _make_turn_encoder(
    spark: SparkSession, tokenizer: LibraryTokenizer
) -> Callable[[str], Column]:
    """Build a UDF that encodes arrays of turns as token `ids` and a loss `mask`."""
    broadcast_tokenizer = share(spark, tokenizer)
    start_token, end_token = (
        np.array(tokenizer.n_ids + offset, TOKEN_ID_DTYPE).tobytes()
        for offset in (0, 1)
    )

    def encode_turns(turn_lists: pa.Array) -> pa.Array:
        roles, texts = turn_lists.flatten().flatten()

        def repeat_per_turn(value: bytes) -> pa.Array:
            return pa.repeat(pa.scalar(value, pa.large_binary()), len(roles))

        headers, bodies, newlines = (
            broadcast_tokenizer.value.encode(TextBatch.of(values))
            for values in (
                pc.binary_join_element_wise(roles, "\n", ""),
                texts,
                repeat_per_turn(b"\n"),
            )
        )
        segments = (
            repeat_per_turn(start_token),
            headers,
            bodies,
            repeat_per_turn(end_token),
            newlines,
        )
        loss_mask = np.outer(
            pc.equal(roles, TRAINED_ROLE), [False, False, True, True, False]
        )
        token_counts = (
            np.column_stack([pc.binary_length(segment) for segment in segments])
            // TOKEN_ID_DTYPE.itemsize
        )
        ids_by_turn = unpack_ids(
            pc.binary_join_element_wise(*segments, repeat_per_turn(b""))
        )
        row_offsets = ids_by_turn.offsets.take(
            pc.subtract(turn_lists.offsets, turn_lists.offsets[0])
        )
        return to_struct_array(
            ids=pa.ListArray.from_arrays(row_offsets, ids_by_turn.values),
            mask=pa.ListArray.from_arrays(
                row_offsets, np.repeat(loss_mask, token_counts.ravel())
            ),
        )

    return arrow_udf(encode_turns, "ids array<int>, mask array<boolean>")
