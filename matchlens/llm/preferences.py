"""Format pairs of conversations for preference training."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.llm.batches import (
    to_list_array,
    segment_sums,
    sizes_to_offsets,
    concat_ranges,
    slice_by_size,
)
from matchlens.llm.tables import (
    broadcast_if_small,
    limit_arrow_batch_size,
    text_or_empty,
)
from matchlens.llm.tokenizing import ENCODE_SLICE_BYTES, Encoder, BroadcastTokenizer
from matchlens.operators.ordering import number_rows
from matchlens.workspace import materialize

TURNS_PER_ROW = 1024
SIDES = ("chosen", "rejected")
PARTS = ("prompt", *SIDES)
HEADER_COLUMNS = ("conv_id", "first_turn", "shared_turns", "usable")
PAIR_SCHEMA = (
    "conv_id bigint, first_turn bigint, shared_turns bigint, usable boolean, prompt string, prompt_ids array<int>, "
    "chosen string, chosen_ids array<int>, chosen_mask array<int>, "
    "rejected string, rejected_ids array<int>, rejected_mask array<int>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``<start>role\\ntext<end>\\n``. The two special tokens get the first ids after the vocabulary."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def render(self, turns: pa.ListArray) -> pa.Array:
        """Render each list of turns as a single string."""
        roles, texts = turns.flatten().flatten()
        rendered = pc.binary_join_element_wise(
            self.start, roles, "\n", texts, self.end, "\n", ""
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(_turn_offsets(turns), rendered), ""
        )

    def encode(
        self, turns: pa.ListArray, encoder: Encoder, start_id: int
    ) -> tuple[pa.ListArray, pa.ListArray]:
        """Return token ids per list of turns, and a loss mask that is 1 on ``trained_role`` text and end tokens.

        Header and text are encoded separately, so no token spans a mask boundary and no text can inject a special token.
        """
        roles, texts = turns.flatten().flatten()
        single_token_offsets = np.arange(len(roles) + 1)
        segments = [
            (start_id, single_token_offsets),
            encoder.encode(pc.binary_join_element_wise(roles, "\n", "")),
            encoder.encode(texts),
            (start_id + 1, single_token_offsets),
            encoder.encode(pa.repeat("\n", len(roles))),
        ]
        sizes = np.column_stack([np.diff(offsets) for _, offsets in segments])
        starts = sizes_to_offsets(sizes.ravel())
        ids = np.empty(starts[-1], np.int32)
        for idx, (values, _) in enumerate(segments):
            ids[concat_ranges(starts[idx : -1 : len(segments)], sizes[:, idx])] = values
        is_trained = pc.equal(roles, self.trained_role).to_numpy(zero_copy_only=False)
        mask = np.repeat(
            np.outer(is_trained, [False, False, True, True, False]).ravel(),
            sizes.ravel(),
        )
        offsets = starts[:: len(segments)][_turn_offsets(turns)]
        return to_list_array(ids, offsets), to_list_array(mask, offsets)


def _turn_offsets(turns: pa.ListArray) -> np.ndarray:
    offsets = turns.offsets.to_numpy()
    return offsets - offsets[0]


def _text_bytes(turns: pa.ListArray) -> np.ndarray:
    return segment_sums(
        pc.binary_length(turns.flatten().field("text")).to_numpy(), _turn_offsets(turns)
    )


def _sortable_turns(turns: DataFrame, side: str, missing_role: str) -> DataFrame:
    message = F.struct(
        F.coalesce("role", F.lit(missing_role)).alias("role"), text_or_empty()
    ).alias("message")
    turn = F.struct(
        F.col("turn").isNull().alias("is_last"),
        F.col("turn").cast("bigint").alias("number"),
        message,
    )
    conv_id = F.col("conv_id").cast("bigint")
    return turns.filter(conv_id.isNotNull()).select(
        conv_id, F.lit(side).alias("side"), turn.alias("turn")
    )


def _compare_sides(turns: DataFrame, trained_role: str) -> DataFrame:
    """Collect the turns of each output row, with the index where the sides diverge and of each side's last reply."""
    first_turn = F.col("first_turn")

    def collect_sorted_turns(side: str) -> Column:
        return F.sort_array(
            F.collect_set(F.when(F.col("side") == side, F.col("turn")))
        )["message"].alias(side)

    def find_last_reply(side: str) -> Column:
        reply_indices = F.transform(
            side,
            lambda turn, idx: F.when(turn["role"] == trained_role, first_turn + idx),
        )
        return F.array_max(reply_indices).alias(f"last_{side}")

    matches = F.array_append(
        F.zip_with(*SIDES, lambda left, right: left.eqNullSafe(right)), False
    )
    shared_turns = (first_turn + F.array_position(matches, False) - 1).alias(
        "shared_turns"
    )
    return (
        turns.groupBy("conv_id", first_turn)
        .agg(*map(collect_sorted_turns, SIDES))
        .select("*", shared_turns, *map(find_last_reply, SIDES))
    )


def _compare_long_sides(
    turns: DataFrame, num_conversations: int, trained_role: str, turns_per_row: int
) -> DataFrame:
    """Apply :func:`_compare_sides` to pairs that span several rows, numbering their turns with a distributed sort."""
    numbered = number_rows(turns.distinct(), ["conv_id", "side"], ["turn"], "place")
    numbered = numbered.withColumn(
        "first_turn", F.col("place") - F.col("place") % turns_per_row
    )
    chunks = materialize(_compare_sides(numbered, trained_role), "long-pairs")
    shared_turns = F.col("shared_turns")
    divergence = F.min(
        F.when(shared_turns < F.col("first_turn") + turns_per_row, shared_turns)
    )
    positions = chunks.groupBy("conv_id").agg(
        F.coalesce(divergence, F.max(shared_turns)).alias("shared_turns"),
        *(F.max(f"last_{side}").alias(f"last_{side}") for side in SIDES),
    )
    return chunks.select("conv_id", "first_turn", *SIDES).join(
        broadcast_if_small(positions, num_conversations), "conv_id", "left"
    )


def split_at_divergence(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate,
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Split each ``conv_id`` into the common prefix of both sides (``prompt``) and each side's remaining turns."""
    sides = (
        _sortable_turns(df, side, template.missing_role)
        for df, side in zip((chosen, rejected), SIDES)
    )
    turns = DataFrame.union(*sides)
    long_ids = materialize(
        turns.groupBy("conv_id").count().filter(F.col("count") > turns_per_row),
        "long-conversations",
    )
    num_long = long_ids.count()
    short_df, long_df = (
        turns.join(broadcast_if_small(long_ids, num_long), "conv_id", how)
        for how in ("anti", "semi")
    )
    pairs = _compare_sides(
        short_df.withColumn("first_turn", F.lit(0).cast("bigint")),
        template.trained_role,
    )
    if num_long:
        pairs = pairs.unionByName(
            _compare_long_sides(long_df, num_long, template.trained_role, turns_per_row)
        )

    has_reply = [
        F.coalesce(F.col(f"last_{side}") >= F.col("shared_turns"), F.lit(False))
        for side in SIDES
    ]
    prefix_len = F.least(
        F.greatest(F.col("shared_turns") - F.col("first_turn"), F.lit(0)),
        F.size("chosen"),
    ).cast("int")
    return pairs.withColumn("usable", has_reply[0] & has_reply[1]).select(
        *HEADER_COLUMNS,
        F.slice("chosen", 1, prefix_len).alias("prompt"),
        *(F.slice(side, prefix_len + 1, F.size(side)).alias(side) for side in SIDES),
    )


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Pair two tables of turns (conv_id, turn, role, text) by ``conv_id``. A pair of typical length is shuffled once.

    The common prefix of both conversations, ``shared_turns`` turns equal in role and text, is rendered once as
    ``prompt``. The rest of each is its completion. All three are returned as text and token ids, and the completions
    also get a loss mask. A pair is ``usable`` if both masks contain a 1, which excludes identical conversations and
    pairs with a missing side.

    A row holds up to ``turns_per_row`` turns per side, starting at ``first_turn``. A longer pair spans several rows,
    whose texts, ids and masks concatenate in that order, so nothing is truncated and no task holds the whole pair.

    Turns are sorted by number, nulls last, then by role and text. Duplicate rows count once. A null text is treated as
    empty and a null role as the template's ``missing_role``. Rows with a null ``conv_id`` and other columns are
    ignored, and empty input produces empty output.
    """
    limit_arrow_batch_size(chosen.sparkSession)
    tokenizer = BroadcastTokenizer(chosen.sparkSession, tokenizer_path)

    def format_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer.encoder(specials_as_text=True)
        for batch in batches:
            for chunk in slice_by_size(
                sum(_text_bytes(batch[part]) for part in PARTS), ENCODE_SLICE_BYTES
            ):
                columns = {name: batch[name][chunk] for name in HEADER_COLUMNS}
                for part in PARTS:
                    ids, mask = template.encode(
                        batch[part][chunk], encoder, tokenizer.size
                    )
                    columns |= {
                        part: template.render(batch[part][chunk]),
                        f"{part}_ids": ids,
                        f"{part}_mask": mask,
                    }
                yield pa.record_batch(columns).drop_columns("prompt_mask")

    return split_at_divergence(chosen, rejected, template, turns_per_row).mapInArrow(
        format_pairs, PAIR_SCHEMA
    )
