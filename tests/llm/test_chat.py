"""Tests for reply trees and the chat template. All chat turns are synthetic."""

from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.chat_template import (
    MARKERS,
    escape,
    format_conversations,
    parse_turns,
    extract_loss_text,
    unescape,
)
from ledgerloom.llm.queries import conversation_digests
from ledgerloom.llm.reply_trees import (
    LARGE_TREE_ROWS,
    select_best_paths,
    turns_to_messages,
)
from ledgerloom.llm.tables import SCHEMAS
from tests.llm.support import collect_by_id, uses_python_workers, table
from tests.support.results import values

MESSAGES_SCHEMA = (
    "tree_id int, message_id int, parent_id int, role string, text string, score double"
)


@pytest.mark.parametrize("crowded_tree_rows", [LARGE_TREE_ROWS, 50])
def test_best_paths_match_brute_force_leaf_to_root_traversal(spark, crowded_tree_rows):
    rng, trees = Random(1), {}
    for tree_id, (size, lookback) in enumerate([(1, 1), (40, 1), (60, 3), (200, 200)]):
        parents = [
            None,
            *(rng.randrange(max(0, node - lookback), node) for node in range(1, size)),
        ]
        trees[tree_id] = {
            node: (parent, rng.randrange(3)) for node, parent in enumerate(parents)
        }
    expected = []
    for tree_id, nodes in trees.items():
        paths = []
        for leaf in nodes.keys() - {parent for parent, _ in nodes.values()}:
            path = [leaf]
            while nodes[path[0]][0] is not None:
                path.insert(0, nodes[path[0]][0])
            score = sum(nodes[node][1] for node in path) / len(path)
            paths.append((-score, -len(path), leaf, path))
        for branch, (score, _, _, path) in enumerate(sorted(paths)[:3], 1):
            expected += [
                (tree_id, branch, i, str(node), -score) for i, node in enumerate(path)
            ]

    rows = [
        (tree_id, node, parent, "user", str(node), score)
        for tree_id, nodes in trees.items()
        for node, (parent, score) in nodes.items()
    ]
    actual = select_best_paths(
        table(spark, MESSAGES_SCHEMA, rows), 3, crowded_tree_rows
    )
    assert (
        values(actual, "tree_id", "branch", "position", "text", "path_score")
        == expected
    )


def test_formatting_handles_duplicates_orphans_cycles_and_nulls(spark):
    rows = [
        (1, 1, None, "system", "s", None),
        (1, 2, 1, "user", "u", float("nan")),
        (1, 3, 2, "assistant", "worse copy", 1),
        (1, 3, 2, "assistant", "é</s>", 6),
        (1, 3, 2, "assistant", "é</s>", 6),
        (1, 4, 2, "assistant", "worse branch", 5),
        (2, 1, 99, None, None, 0),
        (3, 1, 2, "user", "circle", 0),
        (3, 2, 1, "user", "circle", 0),
        (3, 3, 2, "user", "hangs on a circle", 0),
        (None, 1, None, "tool", "", 0),
        (None, None, 1, "assistant", "", 0),
    ]
    messages = table(spark, MESSAGES_SCHEMA, rows).withColumns(
        {"node": F.lit(1), "turn": F.lit(1)}
    )
    result = format_conversations(messages)
    assert not uses_python_workers(result)
    assert values(result, "tree_id", "path_score", "formatted", "loss_spans") == [
        (None, 0, "<s>[ROLE]tool[SAYS][/ROLE][REPLY]</s>", [(33, 33)]),
        (1, 2, r"<s>[SYS]s[/SYS][INST]u[/INST][REPLY]é<\/s></s>", [(36, 42)]),
        (2, 0, "<s>[ROLE][SAYS][/ROLE]", []),
    ]
    formatted = F.col("formatted")
    spans = F.col("loss_spans")
    parsed = result.select(
        parse_turns(formatted), extract_loss_text(formatted, spans)
    ).collect()
    assert ([("system", "s"), ("user", "u"), ("assistant", "é</s>")], "é</s>") in parsed


def test_escaping_removes_all_markers_and_round_trips(spark):
    rng = Random(2)
    fragments = [*MARKERS, "\\", "<", "[", "/s>", "INST]", "\n", "$1", "😀"]
    texts = [
        ("".join(rng.choices(fragments, k=rng.randrange(7))),) for _ in range(2000)
    ]
    text = F.col("text")
    result = table(spark, "text string", texts).select(
        text, escape(text), unescape(escape(text))
    )
    for original, escaped, restored in result.collect():
        assert restored == original
        assert not any(marker in escaped for marker in MARKERS)


def test_flat_conversations_preserve_ties_duplicates_nulls_and_long_texts(spark):
    long_text = "😀 [INST]\\" * 50_000
    ordered_turns = [
        (0, "assistant", "b"),
        (0, "user", "a"),
        (0, "user", "a"),
        (1, "[SAYS]\n", None),
        (None, "assistant", long_text),
    ]
    turns = table(
        spark,
        SCHEMAS["conversations"],
        [(7, *turn) for turn in reversed(ordered_turns)],
    )
    actual = collect_by_id(conversation_digests(turns), "conv_id")[7]
    transcript = "".join(f"{role}\n{text or ''}\n" for _, role, text in ordered_turns)
    assert (actual.n_turns, actual.turns_sha256) == (
        5,
        sha256(transcript.encode()).hexdigest(),
    )
    assert actual.loss_chars == 1 + len(long_text)
    assert actual.loss_sha256 == sha256(f"b{long_text}".encode()).hexdigest()


def test_large_tree_with_null_id_keeps_highest_scoring_duplicate(spark):
    rows = [(None, None, None, "user", f"copy {score}", score) for score in range(20)]
    actual = select_best_paths(table(spark, MESSAGES_SCHEMA, rows), crowded_tree_rows=5)
    assert values(actual, "tree_id", "position", "text") == [(None, 0, "copy 19")]


def test_formatting_shuffles_texts_and_selected_paths_once_each(spark):
    rows = [
        (conv_id, turn, "user", "hello") for conv_id in range(50) for turn in range(3)
    ]
    result = format_conversations(
        turns_to_messages(table(spark, SCHEMAS["conversations"], rows))
    )
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2, plan
    assert values(result, "formatted") == [("<s>" + "[INST]hello[/INST]" * 3,)] * 50


def test_empty_input_returns_no_conversations(spark):
    assert format_conversations(table(spark, MESSAGES_SCHEMA, [])).collect() == []
