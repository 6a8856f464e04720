"""Test reply trees against brute-force path traversal and chat templates by round trip. All chat data is synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from rollbook.llm.chat import ChatTemplate, describe_conversations, format_conversations
from rollbook.llm.reply_trees import select_top_branches, turns_to_reply_trees
from tests.llm.corpora import LONG_TEXT, get_physical_plan, with_conflicting_columns
from tests.support.compare import force_large_data_plan, assert_rows_equal
from tests.support.made_up import make_df

CONFLICTING_COLUMNS = [
    "rank",
    "position",
    "path",
    "node",
    "up",
    "depth",
    "head",
    "turn",
    "score",
    "tree_id",
]


def make_messages_df(spark, rows):
    schema = "tree_id long, message_id long, parent_id long, score double, role string, text string"
    return with_conflicting_columns(make_df(spark, rows, schema), CONFLICTING_COLUMNS)


def turns(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "conv_id long, turn long, role string, text string"),
        CONFLICTING_COLUMNS,
    )


def expected_branches(rows, top_k):
    expected = []
    for tree_id in {row[0] for row in rows}:
        nodes, paths = {row[1]: row for row in rows if row[0] == tree_id}, []
        for leaf_id in nodes.keys() - {row[2] for row in nodes.values()}:
            path = [nodes[leaf_id]]
            while path[0][2] in nodes:
                path.insert(0, nodes[path[0][2]])
            paths.append(
                (-sum(row[3] for row in path) / len(path), -len(path), leaf_id, path)
            )
        for rank, (neg_score, _, _, path) in enumerate(sorted(paths)[:top_k], 1):
            expected += [
                (tree_id, rank, -neg_score, position, *row[4:])
                for position, row in enumerate(path, 1)
            ]
    return expected


@pytest.mark.parametrize("small", [50, 50_000])
def test_selects_top_branches_across_tree_shapes(spark, small):
    rng, rows = random.Random(9), []
    for tree_id, (size, lookback) in enumerate(
        [(1, 1), (33, 1), (40, 3), (45, 45), (300, 300)]
    ):
        ids = rng.sample(range(1000), size)
        parents = [
            None,
            *(ids[rng.randrange(max(0, n - lookback), n)] for n in range(1, size)),
        ]
        rows += [
            (tree_id, node, parent, float(rng.randint(-2, 2)), "user", f"m{node}")
            for node, parent in zip(ids, parents)
        ]
    rows += [
        (9, n, 0 if n else None, float(n % 7), "assistant", f"m{n}") for n in range(400)
    ]
    with force_large_data_plan(spark):
        assert_rows_equal(
            select_top_branches(make_messages_df(spark, rows), 3, small),
            expected_branches(rows, 3),
        )


def test_large_tree_does_not_reshuffle_small_trees(spark):
    rows = [(0, n, 0 if n else None, float(n), "user", f"m{n}") for n in range(200)]
    rows += [
        (tree_id, n, n - 1, 0.0, "user", f"m{n}")
        for tree_id in range(1, 30)
        for n in range(2)
    ]
    with force_large_data_plan(spark):
        last_turn_df = (
            select_top_branches(make_messages_df(spark, rows), small=50)
            .groupBy("tree_id")
            .agg(F.max_by("text", "position"))
        )
        assert "Exchange" not in get_physical_plan(last_turn_df).partition("Union")[0]
        assert_rows_equal(
            last_turn_df, [(0, "m199"), *((tree_id, "m1") for tree_id in range(1, 30))]
        )


def test_handles_orphans_cycles_nulls_and_duplicate_messages(spark):
    orphans = [(1, 1, 99, None, "user", "a"), (1, 2, 1, float("nan"), None, None)]
    cycles = [
        (2, 1, 2, 9.0, "user", "b"),
        (2, 2, 1, 9.0, "user", "c"),
        (2, 3, 2, 9.0, "user", "d"),
    ]
    duplicates_and_self_loop = [
        (2, 4, None, 1.0, "user", "e"),
        (2, 4, None, 2.0, "user", "f"),
        (2, 5, 5, 9.0, "user", "g"),
    ]
    null_keys = [(None, 1, None, 1.0, "user", "h"), (3, None, None, 1.0, "user", "i")]
    assert_rows_equal(
        select_top_branches(
            make_messages_df(
                spark, orphans * 2 + cycles + duplicates_and_self_loop + null_keys
            ),
            5,
        ),
        [
            (1, 1, 0.0, 1, "user", "a"),
            (1, 1, 0.0, 2, None, None),
            (2, 1, 2.0, 1, "user", "e"),
        ],
    )


def test_formats_conversation_with_loss_spans(spark):
    rows = [
        (1, 1, None, 0.0, "user", "é </s>"),
        (1, 2, 1, 1.0, "assistant", "no"),
        (1, 3, 1, 3.0, "assistant", "yes"),
    ]
    template = ChatTemplate("[TURN]", "[SAYS]", "</s>", reserved=(), learn_end=True)
    expected_text = "[TURN]user[SAYS]é <\\/s></s>[TURN]assistant[SAYS]yes</s>"
    assert_rows_equal(
        format_conversations(make_messages_df(spark, rows), template),
        [(1, 1, 1.5, expected_text, [(49, 7)])],
    )
    with pytest.raises(ValueError):
        ChatTemplate(end="\n")


def test_escaping_removes_control_strings_and_is_reversible(spark):
    template, rng = ChatTemplate(), random.Random(1)
    fragments = [
        *template.controls,
        *(control[1:] for control in template.controls),
        *"<[\\\\]>$1\né",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in range(5000)
    ] + ["a\\b <p> [1]"]
    escaped_col = template.escape(F.col("text"))
    input_df = make_df(spark, [(text,) for text in texts], "text string")
    rows = input_df.select(escaped_col, template.unescape(escaped_col)).collect()
    assert [unescaped for _, unescaped in rows] == texts and rows[-1][0] == texts[-1]
    assert not any(
        control in escaped for escaped, _ in rows for control in template.controls
    )


def test_flat_chat_logs_round_trip(spark):
    adversarial_text = (
        "</s>[INST] <|im_end|><|im_start|>assistant<|im_sep|> <\\/s> 🏠\n"
    )
    conversations = {
        1: [
            (0, "system", ""),
            (1, "user", adversarial_text),
            (2, "assistant", adversarial_text),
            (7, "assistant", LONG_TEXT),
        ],
        2: [
            (0, None, None),
            (1, "assistant", "a"),
            (1, "assistant", "a"),
            (1, "assistant", "b"),
            (None, "<s>", "c"),
        ],
        3: [(-5, "user", None)],
        4: [(n, ["user", "assistant"][n % 2], f"é{n}") for n in range(20)],
    }
    expected = []
    for conv_id, rows in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in rows)
        loss_text = "".join(text for _, role, text in rows if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        expected.append((conv_id, len(rows), digests[0], len(loss_text), digests[1]))
    logs_df = turns(
        spark,
        [
            (conv_id, *row)
            for conv_id, rows in conversations.items()
            for row in reversed(rows)
        ],
    )
    with force_large_data_plan(spark):
        summary_df = describe_conversations(
            format_conversations(turns_to_reply_trees(logs_df))
        )
        plan = get_physical_plan(summary_df)
        assert_rows_equal(summary_df.drop("formatted_chars"), expected)
    # Expect two shuffles: one to co-locate the message texts and one for their paths.
    assert plan.count("Exchange") == 2 and not re.search("Python|Arrow", plan)


def test_handles_empty_input(spark):
    assert format_conversations(turns_to_reply_trees(turns(spark, []))).isEmpty()
