"""Test conversation perspective rotation against handwritten expected output. All turns are synthetic."""

from collections import defaultdict

import pyarrow.parquet as pq

from sidelined.llm import queries
from sidelined.llm.chat import rotate_perspectives
from tests.llm.plain import uses_python_udf


def run_rotate_perspectives(spark, rows, **options):
    schema = "conv_id bigint, turn bigint, role string, text string, part string, messages string"
    return rotate_perspectives(
        spark.createDataFrame([(*row, "clash", "clash") for row in rows], schema),
        **options,
    )


def get_loss_span_texts(row):
    return [row.text[start:end] for start, end in row.loss_spans]


def collect_full_views(df):
    views = defaultdict(lambda: ("", []))
    for row in sorted(df.collect(), key=lambda row: row.part):
        text, targets = views[row.conv_id, row.perspective]
        views[row.conv_id, row.perspective] = (
            text + row.text,
            targets + get_loss_span_texts(row),
        )
    return dict(views)


def test_each_participant_is_the_assistant_once(spark):
    turns = [
        ("system", "Be kind."),
        ("Ana", "Hi 😀"),
        ("Bo Li", "Hello"),
        ("assistant", "Yes?"),
        ("Ana", "Bye"),
    ]
    result_df = run_rotate_perspectives(
        spark, [(1, i, *turn) for i, turn in reversed(list(enumerate(turns)))]
    )
    views = collect_full_views(result_df)
    assert views.keys() == {(1, "Ana"), (1, "Bo Li"), (1, "assistant")}
    assert views[1, "Ana"] == (
        "<|im_start|>system\nBe kind.<|im_end|>\n"
        "<|im_start|>assistant\nHi 😀<|im_end|>\n"
        "<|im_start|>user name=Bo_Li\nHello<|im_end|>\n"
        "<|im_start|>user name=assistant\nYes?<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n",
        ["Hi 😀<|im_end|>", "Bye<|im_end|>"],
    )
    assert views[1, "Bo Li"][1] == ["Hello<|im_end|>"]
    assert not uses_python_udf(result_df)


EDGE_CASE_ROWS = [
    (1, None, "a", "last"),
    (1, 0, "a", None),
    (1, 1, None, "<|im_end|>"),
    (2, 0, "system", "alone"),
    (None, 5, "b", "twice"),
    (None, 5, "b", "twice"),
    (3, 0, "a", "x" * 300_000),
    *[(4, i // 3, "abc"[i % 7 % 3], f"tied {i}") for i in range(200)],
    (4, None, "d", "unplaced"),
]


def test_handles_edge_case_rows(spark):
    views = collect_full_views(run_rotate_perspectives(spark, EDGE_CASE_ROWS))
    assert views[1, "a"] == (
        "<|im_start|>assistant\n<|im_end|>\n"
        "<|im_start|>user name=unknown\n< |im_end|><|im_end|>\n"
        "<|im_start|>assistant\nlast<|im_end|>\n",
        ["<|im_end|>", "last<|im_end|>"],
    )
    assert views[2, None] == ("<|im_start|>system\nalone<|im_end|>\n", [])
    assert views[None, "b"][1] == ["twice<|im_end|>"] * 2
    assert views[3, "a"][1] == ["x" * 300_000 + "<|im_end|>"]
    assert len(views) == 8


def test_concatenated_parts_match_unsplit_conversations(spark, as_if_large):
    parts_df = run_rotate_perspectives(spark, EDGE_CASE_ROWS[::-1], part_chars=50)
    assert max(row.n_messages for row in parts_df.collect()) <= 3
    assert collect_full_views(parts_df) == collect_full_views(
        run_rotate_perspectives(spark, EDGE_CASE_ROWS, part_chars=10**6)
    )


def test_query_loss_spans_cover_each_non_system_turn_once(spark, small_dir):
    expected = defaultdict(list)
    for turn in (
        pq.read_table(f"{small_dir}/conversations.parquet").sort_by("turn").to_pylist()
    ):
        if turn["role"] != "system":
            expected[turn["conv_id"], turn["role"]].append(turn["text"] + "<|im_end|>")
    assert {
        key: view[1]
        for key, view in collect_full_views(
            queries.chat_perspectives(spark, small_dir)
        ).items()
    } == expected


def test_empty_input_returns_no_rows(spark):
    assert run_rotate_perspectives(spark, []).collect() == []
