"""Build chat training samples from multi-party conversations, one per participant's perspective."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promotide.operators.joins import GroupSummary
from promotide.operators.ordering import with_running_total

# ChatML message delimiters.
MESSAGE_START = "<|im_start|>"
MESSAGE_END = "<|im_end|>"

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"

_TURN_ORDER = ["unnumbered", "turn", "speaker", "content"]


def _escape_markers(text: Column) -> Column:
    """Escape ChatML markers in the text to prevent message injection."""
    for marker in (MESSAGE_START, MESSAGE_END):
        text = F.replace(text, F.lit(marker), F.lit(marker.replace("<|", "< |")))
    return text


def _group_dialogues(turns: DataFrame, max_turns: int) -> DataFrame:
    """Deduplicate and sort each conversation's turns, and collect them into parts of at most ``max_turns``.

    ``n_participants`` counts the whole conversation, and is null unless it has more than ``max_turns`` rows.
    """
    turn_counts = turns.groupBy("conversation").count()
    long_conversations = GroupSummary(
        turn_counts.where(F.col("count") > max_turns).drop("count"), ["conversation"]
    )
    long_turns = long_conversations.attach(turns, "left_semi")
    numbered_turns = with_running_total(
        long_turns.distinct(), ["conversation"], _TURN_ORDER, F.lit(1)
    )
    participant_counts = (
        long_turns.where(F.col("speaker") != SYSTEM)
        .groupBy("conversation")
        .agg(F.count_distinct("speaker").alias("n_participants"))
    )
    parts = (
        long_conversations.attach(turns, "left_anti")
        .withColumn("part", F.lit(0).cast("long"))
        .unionByName(
            numbered_turns.select(
                *turns.columns, F.expr(f"before DIV {max_turns} AS part")
            )
        )
        .groupBy("conversation", "part")
        .agg(F.sort_array(F.collect_set(F.struct(*_TURN_ORDER))).alias("turns"))
    )
    return GroupSummary(participant_counts, ["conversation"]).attach(parts, "left")


def _build_message(turn: Column, perspective: Column) -> Column:
    role = (
        F.when(turn.speaker == perspective, "assistant")
        .when(turn.speaker == SYSTEM, SYSTEM)
        .otherwise("user")
    )
    name = F.regexp_replace(
        _escape_markers(F.coalesce(turn.speaker, F.lit(UNKNOWN_SPEAKER))), r"\s", "_"
    )
    return F.struct(
        role.alias("role"),
        F.when(role == "user", name).alias("name"),
        turn.content.alias("content"),
    )


def _render_header(message: Column) -> Column:
    return F.concat(
        F.lit(MESSAGE_START),
        F.concat_ws(" name=", message["role"], message["name"]),
        F.lit("\n"),
    )


def _render_message(message: Column) -> Column:
    return F.concat(_render_header(message), message.content, F.lit(f"{MESSAGE_END}\n"))


def _loss_spans(messages: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc.length + F.length(_render_header(message))
        end = start + F.length(message.content) + len(MESSAGE_END)
        span = F.struct(start.alias("start"), end.alias("end"))
        spans = F.when(
            message.role == "assistant", F.array_append(acc.spans, span)
        ).otherwise(acc.spans)
        return F.struct((end + 1).alias("length"), spans.alias("spans"))

    initial_state = F.expr(
        "struct(0 AS length, CAST(array() AS array<struct<start: int, end: int>>) AS spans)"
    )
    return F.aggregate(messages, initial_state, accumulate_spans, lambda acc: acc.spans)


def render_speaker_perspectives(
    conversations: DataFrame, *, speaker: str = "role", max_turns: int = 1000
) -> DataFrame:
    """Render each conversation once per participant, with that speaker as the assistant and the others as named users.

    ``conversations`` has ``conv_id``, ``turn``, ``text`` and the ``speaker`` column. The result has ``conv_id``,
    ``part``, ``speaker``, ``messages``, a ``loss_mask`` with one flag per message, the ChatML ``text``, and
    ``loss_spans``: the ``[start, end)`` code point offsets of each assistant message, including its end marker.

    Conversations longer than ``max_turns`` are split into parts, each rendered once per participant who speaks
    in it; no turn or text is truncated. If any participant has no turns in a part, that part also produces one
    context row shared by all such participants, with a null ``speaker`` and an all-false mask. ``system`` turns and
    turns with a null speaker (rendered as the user ``unknown``) are context only, so a conversation with no other
    turns produces no rows. Null text is treated as empty, and null ids are grouped into one conversation. Rows are
    deduplicated, null turn numbers sort last, and ties are broken by speaker and text. Other columns are ignored,
    and empty input returns no rows.
    """
    if max_turns < 1:
        raise ValueError("A part needs at least one turn")
    turns = conversations.select(
        F.struct("conv_id").alias("conversation"),
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        F.col(speaker).cast("string").alias("speaker"),
        _escape_markers(F.coalesce("text", F.lit(""))).alias("content"),
    )
    participants = F.array_distinct(
        F.filter("turns.speaker", lambda name: name != SYSTEM)
    )
    has_silent = F.size(participants) < F.col("n_participants")
    perspectives = F.when(
        has_silent, F.array_append(participants, F.lit(None).cast("string"))
    ).otherwise(participants)
    messages = F.transform("turns", lambda turn: _build_message(turn, F.col("speaker")))
    return (
        _group_dialogues(turns, max_turns)
        .withColumn("speaker", F.explode(perspectives))
        .select("conversation.conv_id", "part", "speaker", messages.alias("messages"))
        .withColumn(
            "loss_mask",
            F.transform("messages", lambda message: message.role == "assistant"),
        )
        .withColumn("text", F.array_join(F.transform("messages", _render_message), ""))
        .withColumn("loss_spans", _loss_spans(F.col("messages")))
    )
