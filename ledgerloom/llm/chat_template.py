r"""Format conversations as training text with a loss mask, and parse them back into turns.

    <s>[SYS]Be brief.[/SYS][INST]Hello[/INST][REPLY]Hi</s>[ROLE]tool[SAYS]42[/ROLE]

Message text and role names are escaped: backslashes are doubled, and a backslash is inserted after
the first character of each marker, as in `<\/s>`. This prevents a message from closing its own turn
or injecting a turn for another role.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.reply_trees import select_best_paths

TRAINED_ROLE = "assistant"

_START = "<s>"
_ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
_OTHER_OPEN = "[ROLE]"
_OTHER_SAYS = "[SAYS]"
_OTHER_CLOSE = "[/ROLE]"
_OPENERS = (*(opener for opener, _ in _ROLE_MARKERS.values()), _OTHER_OPEN)
_CLOSERS = (*(closer for _, closer in _ROLE_MARKERS.values()), _OTHER_CLOSE)
MARKERS = (_START, *_OPENERS, _OTHER_SAYS, *_CLOSERS)


def escape(text: Column) -> Column:
    """Escape backslashes and template markers in `text`."""
    marker_patterns = (
        f"{re.escape(marker[0])}(?={re.escape(marker[1:])})" for marker in MARKERS
    )
    return F.regexp_replace(text, "|".join((r"\\", *marker_patterns)), r"$0\\")


def unescape(text: Column) -> Column:
    """Remove the escaping added by `escape`."""
    return F.regexp_replace(text, r"\\(.)", "$1")


def format_conversations(messages: DataFrame, max_branches: int = 1) -> DataFrame:
    """Format each of the top `max_branches` paths of every reply tree as a training text.

    Returns `tree_id`, `branch`, `leaf_id`, `path_score`, the `formatted` text and its `loss_spans`:
    the `start` and exclusive `end` of each assistant message, in code points. A null role or text
    is treated as empty. See `reply_trees.select_best_paths` for how malformed rows and ties are
    handled.

    A tree's paths are distributed across tasks. Only the turns of a single path, which form one
    output row, need to be in the same partition.
    """
    path_columns = ["tree_id", "branch", "leaf_id", "path_score"]
    role = F.coalesce("role", F.lit(""))
    opener = F.concat(F.lit(_OTHER_OPEN), escape(role), F.lit(_OTHER_SAYS))
    closer = F.lit(_OTHER_CLOSE)
    for role_name, (open_marker, close_marker) in _ROLE_MARKERS.items():
        opener = F.when(role == role_name, open_marker).otherwise(opener)
        closer = F.when(role == role_name, close_marker).otherwise(closer)

    running_window = Window.partitionBy(*path_columns).orderBy("position")
    body_end = (
        len(_START) + F.sum(F.length("turn")).over(running_window) - F.length(closer)
    )
    span = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    turn = F.struct(
        "position", "turn", F.when(role == TRAINED_ROLE, span).alias("span")
    )
    return (
        select_best_paths(messages, max_branches)
        .withColumn("body", escape(F.coalesce("text", F.lit(""))))
        .withColumn("turn", F.concat(opener, "body", closer))
        .withColumn("end", body_end)
        .groupBy(*path_columns)
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select(
            *path_columns,
            F.concat(F.lit(_START), F.array_join("turns.turn", "")).alias("formatted"),
            F.array_compact("turns.span").alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of (`role`, `text`) structs, one per turn."""

    def parse_turn(turn: Column) -> Column:
        parts = F.split(turn, "|".join(map(re.escape, MARKERS)))
        role = unescape(parts[1])
        for role_name, (open_marker, _) in _ROLE_MARKERS.items():
            role = F.when(turn.startswith(open_marker), role_name).otherwise(role)
        return F.struct(
            role.alias("role"), unescape(F.element_at(parts, -2)).alias("text")
        )

    segments = F.split(formatted, f"(?={'|'.join(map(re.escape, _OPENERS))})")
    return F.transform(F.filter(segments, lambda _, index: index > 0), parse_turn)


def extract_loss_text(formatted: Column, spans: Column) -> Column:
    """Return the text covered by the loss spans, unescaped and concatenated."""

    def extract_span(span: Column) -> Column:
        return unescape(
            F.substring(formatted, span["start"] + 1, span["end"] - span["start"])
        )

    return F.array_join(F.transform(spans, extract_span), "")
