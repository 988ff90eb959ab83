"""Finds the structural faults of conversations, and makes the cheapest edits that mend them.

Faults are found by built-in functions. Only one character per turn goes to Python, where
``edit_paths`` chooses the edits. A conversation that spans segments is still repaired as a whole:
each segment is summarised as one step, the same search over those steps fixes the state at every
segment boundary, and then all segments are solved side by side.
"""

from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    expr,
    get,
    greatest,
    length,
    lit,
    octet_length,
    posexplode,
    replace,
    rtrim,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    try_add,
    upper,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type

from growthmill.functions.documents import evaluate_once
from growthmill.llm.conversations import (
    SEGMENT,
    SEGMENT_TURNS,
    collect_turn_segments,
    aggregate_by_conversation,
)
from growthmill.llm.edit_paths import (
    END,
    OTHER_ROLE,
    START,
    UNUSABLE,
    EditCosts,
    Repairer,
    Step,
    find_min_cost_path,
    compose_steps,
)
from growthmill.llm.frames import limit_arrow_batches
from growthmill.llm.text import WHITE_SPACE, or_empty
from growthmill.operators.joins import lookup_join, measured
from growthmill.operators.ordering import exclusive_cumulative_sum
from growthmill.runtime import materialize, register_module_by_value

FAULT_TYPES = ["blank", "duplicate", "truncated"]
COUNT_COLUMNS = ["gaps", *FAULT_TYPES, "illegal", "cost"]

_EDIT_TYPE = pa.struct({"edit": pa.string(), "source": pa.int32(), "role": pa.string()})
_EDIT_SCRIPT_TYPE = pa.struct({"cost": pa.int64(), "edits": pa.list_(_EDIT_TYPE)})
_STEP_TYPE = pa.list_(pa.list_(pa.struct({"target": pa.int32(), "cost": pa.int64()})))
_PATH_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))

register_module_by_value(__name__)


def _with_faults(segments: DataFrame, seen: Column) -> DataFrame:
    """Give each turn its first ``fault``. ``seen`` holds the places said in earlier segments."""
    said = col("said")

    def judged(turn: Column, place: Column) -> Column:
        ending = col("endings")[place]
        is_repeat = (array_position(said, said[place]) <= place) | array_contains(
            seen, place
        )
        fault = (
            when(ending == "", "blank")
            .when(is_repeat, "duplicate")
            .when(~ending.isin(*".!?"), "truncated")
        )
        return turn.withField("fault", fault)

    def last_character(turn: Column) -> Column:
        return substring(rtrim(turn["text"], lit(WHITE_SPACE)), -1, 1)

    helpers = {
        "said": transform("turns", lambda turn: turn.dropFields("turn")),
        "endings": transform("turns", last_character),
    }
    faulted = evaluate_once(transform("turns", judged))
    return segments.withColumns(helpers).withColumn("turns", faulted).drop(*helpers)


def _role_initial(turn: Column) -> Column:
    return substring(turn["role"], 1, 1)


def _encode_turn_kinds() -> Column:
    def kind(turn: Column) -> Column:
        initial = when(_role_initial(turn).isin(*"sua"), _role_initial(turn)).otherwise(
            OTHER_ROLE
        )
        return (
            when(turn["fault"].isNull(), initial)
            .when(turn["fault"] == "truncated", upper(initial))
            .otherwise(UNUSABLE)
        )

    return concat_ws("", transform("turns", kind), when(col("is_last"), END))


def _steps_to_arrow(steps: list[Step]) -> pa.Array:
    return pa.array(
        [[list(moves.items()) for moves in step] for step in steps], _STEP_TYPE
    )


def _steps_from_arrow(steps: pa.ListScalar) -> list[Step]:
    return [[dict(map(dict.values, moves)) for moves in step] for step in steps.as_py()]


def _boundary_states(summaries: DataFrame, longest: int, fan_in: int) -> DataFrame:
    """The ``start`` and ``end`` state of each segment, from each one's ``step``.

    Steps are handled ``fan_in`` at a time. If the ``longest`` conversation has more, each group
    is first joined into one step, and the states around the groups are found in the same way.
    """

    @arrow_udf(from_arrow_type(_STEP_TYPE))
    def joined(groups: pa.Array) -> pa.Array:
        return _steps_to_arrow(
            [compose_steps(_steps_from_arrow(steps)) for steps in groups]
        )

    @arrow_udf(from_arrow_type(_PATH_TYPE))
    def path(groups: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        asked = zip(
            map(_steps_from_arrow, groups), starts.to_pylist(), ends.to_pylist()
        )
        return pa.array([find_min_cost_path(*each) for each in asked], _PATH_TYPE)

    parts = sort_array(collect_list(struct("segment", "step")))
    number = expr(f"segment div {fan_in}").alias("segment")
    groups = summaries.groupBy("conversation", number).agg(parts["step"].alias("steps"))
    if longest <= fan_in:
        groups = groups.withColumns({"start": lit(START), "end": lit(START)})
    else:
        groups = materialize(groups)
        coarser = groups.select(*SEGMENT, joined("steps").alias("step"))
        groups = groups.join(
            _boundary_states(coarser, -(-longest // fan_in), fan_in), SEGMENT
        )
    states = groups.select(*SEGMENT, posexplode(path("steps", "start", "end")))
    own_number = col("segment") * fan_in + col("pos")
    return states.select("conversation", own_number.alias("segment"), "col.*")


def _find_cross_segment_duplicates(cut: DataFrame) -> DataFrame:
    digests = transform(
        "turns", lambda it: sha2(concat(sha2(it.role, 256), it.text), 256)
    )
    said = materialize(
        cut.select(*SEGMENT, posexplode(digests).alias("place", "digest"))
    )
    firsts = said.groupBy("conversation", "digest").agg(F.min("segment").alias("first"))
    repeats = lookup_join(said, firsts, on=["conversation", "digest"]).where(
        "segment > first"
    )
    return repeats.groupBy(SEGMENT).agg(collect_list("place").alias("seen"))


def _with_segment_context(cut: DataFrame, repairer: Repairer, fan_in: int) -> DataFrame:
    """Give segments their faults, their states and the ``previous`` turn. No text is shuffled."""

    @arrow_udf(from_arrow_type(_STEP_TYPE))
    def summary(kinds: pa.Array) -> pa.Array:
        return _steps_to_arrow(list(map(repairer.summary, kinds.to_pylist())))

    seen = measured(_find_cross_segment_duplicates(cut))
    judged = _with_faults(lookup_join(cut, seen, on=SEGMENT), col("seen")).drop("seen")
    last = element_at("turns", -1).withField("text", lit(""))
    summaries = materialize(
        judged.select(
            *SEGMENT,
            summary(_encode_turn_kinds()).alias("step"),
            last.alias("previous"),
        )
    )
    longest = summaries.agg(F.max("segment")).first()[0] + 1
    states = measured(_boundary_states(summaries, longest, fan_in))
    previous = summaries.drop("step").withColumn("segment", col("segment") + 1)
    return lookup_join(judged, states, previous, on=SEGMENT)


def _structure_counts() -> list[Column]:
    turns = col("turns")

    def before(place: Column) -> Column:
        return coalesce(get(turns, place - 1), col("previous"))

    def skipped(turn: Column, place: Column) -> Column:
        leap = turn["turn"].cast("decimal(19,0)") - before(place)["turn"]
        return greatest(leap - 1, lit(0)).try_cast("bigint")

    def is_illegal(turn: Column, place: Column) -> Column:
        return ~concat(_role_initial(before(place)), _role_initial(turn)).isin(
            "su", "ua", "au"
        )

    def count(fault: str) -> Column:
        return F.size(F.filter(turns["fault"], lambda found: found == fault)).alias(
            fault
        )

    return [
        aggregate(transform(turns, skipped), lit(0).cast("bigint"), try_add).alias(
            "gaps"
        ),
        *map(count, FAULT_TYPES),
        F.size(F.filter(turns, is_illegal)).alias("illegal"),
    ]


def _apply_edit(edit: Column) -> Column:
    turn = get("turns", edit["source"])
    return struct(
        edit["edit"].alias("edit"),
        turn["turn"].alias("turn"),
        coalesce(edit["role"], turn["role"]).alias("role"),
        or_empty(turn["text"]).alias("text"),
        turn["fault"].alias("fault"),
    )


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), segment_turns: int = SEGMENT_TURNS
) -> DataFrame:
    """Repair the rows of ``conv_id``, ``turn``, ``role`` and ``text``, in the order of ``turn``.

    A turn's fault is the first of: ``blank`` (only white space), ``duplicate`` (its role and text
    came earlier) and ``truncated`` (it does not end in one of ``.!?``). Blank and duplicate turns
    are deleted. The others are kept, deleted or given another role, and empty turns are inserted,
    until the roles' initials read ``(s?(ua)+)?``. Of the cheapest repairs, that with the least
    ``audit``, the initials of its edits, is made.

    Returns a row per ``conv_id`` and ``segment``, of which only a very long conversation has more
    than one; it ``continues`` if earlier segments keep a turn. The row counts the ``gaps`` in the
    turn numbers, each fault, the ``illegal`` successions of roles and the ``cost``. ``edits`` lists
    each ``edit`` with the turn as it leaves it.

    Null ids form one conversation. Turns without a number come first and leave no gap, and equal
    numbers are ordered by role and text, so a repeated row is a duplicate. Null roles and texts are
    empty. Gaps too wide for a long are null. Other columns are ignored, and no rows give none.
    """
    limit_arrow_batches(turns.sparkSession)
    repairer = Repairer(costs)

    @arrow_udf(from_arrow_type(_EDIT_SCRIPT_TYPE))
    def script(kinds: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        asked = kinds.to_pylist(), starts.to_pylist(), ends.to_pylist()
        return pa.array(map(cache(repairer.script), *asked), _EDIT_SCRIPT_TYPE)

    role = or_empty("role").alias("role")
    text = or_empty("text").alias("text")
    turn = struct(col("turn").cast("bigint").alias("turn"), role, text)
    size = octet_length(role) + octet_length(text)
    whole, cut = collect_turn_segments(turns, turn, size, segment_turns)
    alone = {"start": lit(START), "end": lit(START), "previous": lit(None)}
    judged = _with_faults(whole, array().cast("array<int>")).withColumns(alone)
    if cut is not None:
        judged = judged.unionByName(
            _with_segment_context(cut, repairer, max(segment_turns, 2))
        )
    return judged.withColumn(
        "script", evaluate_once(script(_encode_turn_kinds(), "start", "end"))
    ).select(
        "conversation.conv_id",
        "segment",
        "is_last",
        (col("start") != START).alias("continues"),
        *_structure_counts(),
        "script.cost",
        array_join("script.edits.edit", "").alias("audit"),
        transform("script.edits", _apply_edit).alias("edits"),
    )


def _non_delete_edits() -> Column:
    return F.filter("edits", lambda edit: edit["edit"] != "D")


def repaired_turns(repairs: DataFrame) -> DataFrame:
    """The sound conversations as rows, numbered anew from 0, each with its edit and any fault."""
    stored = materialize(repairs.withColumn("conversation", struct("conv_id")))
    cut = stored.where((col("segment") > 0) | ~col("is_last"))
    sizes = cut.select(*SEGMENT, length(replace("audit", lit("D"))).alias("size"))
    counted = exclusive_cumulative_sum(sizes, SEGMENT, col("size"), "before")
    firsts = counted.groupBy("conversation").agg(F.min("before").alias("zero"))
    offsets = lookup_join(counted, firsts, on="conversation").select(
        *SEGMENT, (col("before") - col("zero")).alias("offset")
    )
    placed = lookup_join(stored, measured(offsets), on=SEGMENT)
    turns = placed.select("conv_id", "offset", posexplode(_non_delete_edits()))
    number = (zeroifnull("offset") + col("pos")).alias("turn")
    return turns.select(
        "conv_id", number, "col.role", "col.text", "col.edit", "col.fault"
    )


def repair_report(repairs: DataFrame) -> DataFrame:
    """Per conversation: the counts, the audit, and the SHA-256 of its lines of ``role:text``."""
    lines = transform(
        _non_delete_edits(), lambda turn: concat_ws(":", turn["role"], turn["text"])
    )
    text = concat_ws("\n", when(col("continues"), ""), lines)
    return aggregate_by_conversation(
        repairs, COUNT_COLUMNS, {"repaired_sha256": text}, joined=["audit"]
    )
