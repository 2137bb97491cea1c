"""Chat formatting for preference training, in built-in functions only.

The turns that a chosen and a rejected conversation start with are rendered once, as the prompt.
What is left of each is its completion, with a mask of the characters on which the loss is taken.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    floor,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from creditloom.llm.frames import join_on_row_key, salted_join, sanitize_text
from creditloom.operators.ordering import add_group_position
from creditloom.runtime import checkpointed

SIDES = ("chosen", "rejected")
TURNS_PER_ROW = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """How a turn is written; ChatML by default. The loss covers text and ``end_of_turn``."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    missing_role: str = "unknown"

    def render(self, turns: Column) -> Column:
        """The text of a list of turns."""
        ending = lit(self.end_of_turn + self.after_turn)
        written = transform(
            turns, lambda turn: concat(self._header(turn), turn.text, ending)
        )
        return array_join(written, "")

    def mask(self, turns: Column) -> Column:
        """The trained spans of that text, in code points from 0; ``end`` is exclusive."""

        def add(so_far: Column, turn: Column) -> Column:
            start = so_far["length"] + length(self._header(turn))
            end = start + length(turn.text) + len(self.end_of_turn)
            more = array_append(
                so_far.spans, struct(start.alias("start"), end.alias("end"))
            )
            spans = when(turn.role.isin(*self.trained_roles), more).otherwise(
                so_far.spans
            )
            return struct(
                (end + len(self.after_turn)).alias("length"), spans.alias("spans")
            )

        no_spans = array().cast("array<struct<start: int, end: int>>")
        nothing = struct(lit(0).alias("length"), no_spans.alias("spans"))
        return aggregate(turns, nothing, add, lambda whole: whole.spans)

    def _header(self, turn: Column) -> Column:
        return concat(lit(self.before_role), turn.role, lit(self.after_role))


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = TURNS_PER_ROW,
    id_col: str = "conv_id",
    rejected_as_edits: bool = False,
) -> DataFrame:
    """Pair the conversations of two tables of ``turn``, ``role`` and ``text`` by their id.

    Returns the id, ``part``, ``n_prompt_turns``, ``prompt``, ``chosen``, ``chosen_mask``,
    ``rejected``, ``rejected_mask`` and ``trainable``, which says that both masks cover something.
    The prompt and a completion add up to that side's whole conversation. So equal conversations
    have empty completions, and one without a partner has an empty prompt.

    With ``rejected_as_edits``, ``rejected`` need not repeat the conversation, as in a log of
    regenerated answers: for every turn number that it lacks, it has the chosen side's turns. Those
    are then stored and shuffled only once.

    A pair is one row, with ``part`` 0. Only if a side has over ``turns_per_row`` turns does it go
    on in further rows, so that no conversation is too long for a task; their texts add up in order.
    Turn numbers only order the turns, so they may have gaps and differ between the sides.

    Repeated rows count once, and turns with the same number are ordered by role and text. A null
    turn number comes last, a null role is ``missing_role`` and a null text is empty. Rows with a
    null id belong to no pair. Texts are never cut, other columns are ignored, and empty tables give
    no rows.
    """
    turns = _select_turns(chosen, "chosen", id_col, template).union(
        _select_turns(rejected, "rejected", id_col, template)
    )
    sizes = turns.groupBy("id", "side").count()
    long_ids = checkpointed(sizes.filter(col("count") > turns_per_row).select("id"))
    if long_ids.isEmpty():
        parts = _collect_turns(turns, lit(0), rejected_as_edits)
    else:
        short, long = (
            join_on_row_key(turns, col("id"), long_ids, how)
            for how in ("left_anti", "left_semi")
        )
        parts = _collect_turns(short, lit(0), rejected_as_edits).unionByName(
            _collect_turns_in_parts(long, turns_per_row, rejected_as_edits)
        )

    shared = col("shared").cast("int")
    columns = [template.render(F.slice("chosen", 1, shared)).alias("prompt")]
    for side in SIDES:
        rest = F.slice(side, shared + 1, size(side))
        columns += [
            template.render(rest).alias(side),
            template.mask(rest).alias(f"{side}_mask"),
        ]
    return parts.select(
        col("id").alias(id_col), "part", shared.alias("n_prompt_turns"), *columns
    ).withColumn("trainable", least(size("chosen_mask"), size("rejected_mask")) > 0)


def _select_turns(
    table: DataFrame, side: str, id_col: str, template: ChatTemplate
) -> DataFrame:
    return table.filter(isnotnull(id_col)).select(
        col(id_col).alias("id"),
        lit(side).alias("side"),
        "turn",
        coalesce("role", lit(template.missing_role)).alias("role"),
        sanitize_text("text").alias("text"),
    )


def _collect_turns(turns: DataFrame, part: Column, as_edits: bool) -> DataFrame:
    """Per id and ``part``, each side's messages in order, and how many of them are ``shared``."""
    in_order = struct(isnull("turn"), "turn", struct("role", "text").alias("message"))
    parts = turns.groupBy("id", part.cast("long").alias("part")).agg(
        *(
            collect_set(when(col("side") == side, in_order)).alias(side)
            for side in SIDES
        )
    )
    if as_edits:
        parts = parts.withColumn(
            "rejected", _apply_edits(col("chosen"), col("rejected"))
        )
    parts = parts.withColumns(
        {side: sort_array(side).getField("message") for side in SIDES}
    )
    return parts.withColumn("shared", _common_prefix_length(*map(col, SIDES)))


def _collect_turns_in_parts(
    turns: DataFrame, turns_per_row: int, as_edits: bool
) -> DataFrame:
    """The same for conversations of any length, whose turns many tasks count off together."""
    turns = checkpointed(turns.distinct().withColumn("place", struct("id", "turn")))
    if as_edits:
        chosen, edits = (turns.filter(col("side") == side) for side in SIDES)
        unedited = salted_join(
            chosen, edits.select("place").distinct(), "place", "left_anti"
        )
        turns = turns.unionByName(unedited.withColumn("side", lit("rejected")))
    counted = add_group_position(
        turns, [asc_nulls_last("turn"), "role", "text"], by=["id", "side"]
    )
    part = floor(col("position") / turns_per_row)
    return _reset_shared_after_divergence(
        checkpointed(_collect_turns(counted, part, as_edits=False))
    )


def _apply_edits(turns: Column, edits: Column) -> Column:
    """The ``edits``, and the ``turns`` whose number none of them has."""

    def stays(turn: Column) -> Column:
        return ~exists(edits, lambda edit: edit.turn.eqNullSafe(turn.turn))

    return concat(F.filter(turns, stays), edits)


def _common_prefix_length(left: Column, right: Column) -> Column:
    agreements = zip_with(left, right, lambda one, other: one.eqNullSafe(other))
    return array_position(array_append(agreements, False), False) - 1


def _reset_shared_after_divergence(parts: DataFrame) -> DataFrame:
    """Once a pair's sides have differed, its later parts are all completion."""
    forks = (
        parts.filter("chosen != rejected")
        .groupBy("id")
        .agg(F.min("part").alias("fork"))
    )
    shared = when(col("fork") < col("part"), 0).otherwise(col("shared"))
    return (
        salted_join(parts, forks, "id", "left")
        .withColumn("shared", shared)
        .drop("fork")
    )
