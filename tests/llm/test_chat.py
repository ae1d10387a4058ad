"""Test reply trees against a reference traversal and the chat template by round trip, on synthetic turns."""

from __future__ import annotations

import random
import re

from pyspark.sql.functions import col

from plumeline.llm import reply_trees
from plumeline.llm.chat_template import (
    CLOSING,
    OPENING,
    extract_masked_texts,
    parse_turns,
)
from plumeline.llm.reply_trees import format_reply_chains, format_reply_trees
from tests.llm.corpora import EDGE_CASE_TEXTS, by_id, table, with_conflicting_columns

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def parse_formatted(formatted_df):
    loss_texts = extract_masked_texts(col("formatted").cast("binary"), "loss_spans")
    return formatted_df.withColumns(
        {"turns": parse_turns("formatted"), "loss": loss_texts}
    )


def test_top_branches_match_reference_traversal(spark, as_on_a_cluster):
    rng, rows, expected = random.Random(8), [], {}
    for conv_id in (1, 2, None):
        parents = {
            n: rng.randint(max(0, n - 4), n - 1) if n else None for n in range(30)
        }
        scores = {n: float(rng.randint(0, 2)) for n in parents}
        rows += [(conv_id, n, parents[n], "user", str(n), scores[n]) for n in parents]
        paths = [[leaf] for leaf in parents.keys() - parents.values()]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (
                -sum(map(scores.get, path)) / len(path),
                -len(path),
                path[-1],
            )
        )
        expected |= {
            (conv_id, branch): path for branch, path in enumerate(paths[:3], 1)
        }
    result = parse_formatted(
        format_reply_trees(table(spark, rows, MESSAGES_SCHEMA), branches=3)
    ).collect()
    assert {
        (x.conv_id, x.branch): [int(turn.text) for turn in x.turns] for x in result
    } == expected


def test_handles_orphans_cycles_and_duplicate_messages(spark):
    rows = [
        (1, 1, 99, "user", "Hi", None),
        (1, 2, 1, "assistant", "Hello", 2.0),
        (1, 2, 1, "assistant", "Draft", 1.0),
        (1, None, 2, "user", "No id", 9.0),
        (1, 3, 4, "user", "Round", 9.0),
        (1, 4, 3, "user", "And round", 9.0),
        (1, 5, 4, "user", "Below a circle", 9.0),
    ]
    messages = with_conflicting_columns(
        table(spark, rows, MESSAGES_SCHEMA), "tree", "node", "formatted"
    )
    expected_text = "### user:\nHi</turn>\n### assistant:\nHello</turn>\n"
    assert format_reply_trees(messages, 5).collect() == [
        (1, 1, 2, 1.0, expected_text, [(35, 40)])
    ]


def test_escaping_prevents_turn_injection_via_text_or_role(spark):
    rng = random.Random(9)
    fragments = [
        "\\",
        "#",
        "### ",
        "</turn>",
        "</turn",
        "<\\/turn>",
        "\n",
        ":\n",
        ":",
        "é😀",
        "$1",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    def make_turn():
        return (
            rng.choice(["assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )

    chats = [[make_turn(), make_turn(), make_turn()] for _ in range(150)]
    chats.append(
        [("assistant", text or "") for text in [*EDGE_CASE_TEXTS[:3], "#" * 2_000_000]]
    )
    rows = [
        (n, turn, *pair)
        for n, chat in enumerate(chats)
        for turn, pair in enumerate(chat)
    ]
    formatted_df = format_reply_chains(table(spark, rows, TURNS_SCHEMA))
    result = by_id(parse_formatted(formatted_df), "conv_id")
    for conv_id, chat in enumerate(chats):
        row = result[conv_id]
        assert row.turns == chat
        assert row.loss == [text for role, text in chat if role == "assistant"]
        assert row.formatted.count(CLOSING) == row.formatted.count(OPENING) == len(chat)


def test_chain_preserves_all_rows_in_turn_order(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (1, 0, None, None),
    ]
    turns = with_conflicting_columns(
        table(spark, [*rows, rows[1]], TURNS_SCHEMA), "message_id", "score"
    )
    actual = parse_formatted(format_reply_chains(turns)).first().turns
    assert actual == [
        ("", ""),
        ("user", "a"),
        ("user", "b"),
        ("user", "b"),
        ("user", "last"),
    ]


def test_returns_complete_paths_at_every_depth(spark):
    # Trees with an odd ID start at an orphaned message, and half of all trees have a competing path.
    path_lengths = {
        4 * length + variant: length for length in range(1, 10) for variant in range(4)
    }
    rows = [
        (conv_id, n, n - 1 if n or conv_id % 2 else None, "user", str(n), 0.0)
        for conv_id, length in path_lengths.items()
        for n in range(length)
    ]
    rows += [
        (conv_id, 99, None, "user", "99", -1.0)
        for conv_id in path_lengths
        if conv_id % 4 > 1
    ]
    result = parse_formatted(
        format_reply_trees(table(spark, rows, MESSAGES_SCHEMA))
    ).collect()
    paths = sorted((x.conv_id, [int(turn.text) for turn in x.turns]) for x in result)
    assert paths == [
        (conv_id, list(range(length))) for conv_id, length in path_lengths.items()
    ]


def test_empty_input_returns_no_rows(spark):
    assert format_reply_chains(table(spark, [], TURNS_SCHEMA)).count() == 0
    assert format_reply_trees(table(spark, [], MESSAGES_SCHEMA)).count() == 0


def test_plan_has_one_shuffle_and_no_python_udfs(spark, as_on_a_cluster, capsys):
    rows = [(n // 3, n % 3, "user", str(n)) for n in range(12)]
    format_reply_chains(table(spark, rows, TURNS_SCHEMA)).explain("formatted")
    plan = capsys.readouterr().out
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
    assert not re.search("EvalPython|InPandas|InArrow", plan)


def test_large_tree_is_pruned_to_selected_paths(spark, as_on_a_cluster, monkeypatch):
    monkeypatch.setattr(reply_trees, "TREE_BYTES", 2000)
    rows = [(None, n, 0, "assistant", f"Answer {n}", float(n)) for n in range(1, 200)]
    rows += 100 * [(None, 0, None, "user", "Ask", 0.0)] + [
        (1, 0, None, "user", "Ask", 0.0)
    ]
    result = parse_formatted(
        format_reply_trees(table(spark, rows, MESSAGES_SCHEMA), branches=2)
    ).collect()
    assert {(x.conv_id, x.branch): [turn.text for turn in x.turns] for x in result} == {
        (None, 1): ["Ask", "Answer 199"],
        (None, 2): ["Ask", "Answer 198"],
        (1, 1): ["Ask"],
    }
