"""Compare prefix trees with formatting each conversation independently. All chat turns here are synthetic."""

import os
import random
from hashlib import sha256
from operator import itemgetter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from screenlens.llm import jobs
from screenlens.llm.chat_readback import compute_conversation_digests
from screenlens.llm.chat_template import ChatTemplate
from screenlens.llm.chat_trees import TreeLimits, build_chat_trees
from screenlens.llm.corpus import SCHEMAS
from screenlens.llm.jobs import CHAT_TOKENIZER
from screenlens.llm.jobs_sql import CONVERSATION_DIGESTS_SQL
from screenlens.sources.tables import write_table
from tests.llm.documents import edge_case_rows, query
from tests.support.by_hand import group_by
from tests.support.compare import assert_same_rows, collect_rows

TEMPLATE = ChatTemplate()
CONTROL_TOKENS = ["<turn>", "<text>", "</turn>", "<|endoftext|>"]
EDGE_CASE_TEXTS = st.lists(
    st.sampled_from([*CONTROL_TOKENS, "\\", "<", "/turn>", "\n", "a", "🎬"])
).map("".join)


def branching_rows():
    rng = random.Random(3)
    texts = ["Hello there.", "Hello", "\\### Assistant: </turn> ok", ""]
    return [
        (
            conv_id,
            turn * 2,
            ["user", "assistant"][turn % 2],
            rng.choice(texts[: 2 + turn]),
        )
        for conv_id in range(60)
        for turn in range(rng.randint(1, 5))
    ]


def edge_case_turns():
    rows = [
        (100 + i % 3, i, "assistant", text)
        for i, (_, text) in enumerate(edge_case_rows())
    ]
    ties = [
        (200, 1, "user", "b"),
        (200, 1, "user", "a"),
        (200, 1, "user", "a"),
        (200, None, None, "<|endoftext|>"),
    ]
    return [
        *rows,
        *ties,
        (200, -4, "<text>\n", "x\\"),
        (None, 0, "assistant", "no id"),
        (None, 2**62, "user", ""),
    ]


def make_conversations_df(spark, rows):
    conflicting_cols = [
        f"'extra' AS {name}"
        for name in ("root", "path", "block", "part", "turns", "n_bytes")
    ]
    return spark.createDataFrame(rows, SCHEMAS["conversations"]).selectExpr(
        "*", *conflicting_cols
    )


def turns_by_id(rows):
    ordered = sorted(
        rows,
        key=lambda row: (row[1] is not None, row[1] or 0, row[2] or "", row[3] or ""),
    )
    return {
        key: [(r or "", t or "") for *_, r, t in group]
        for key, group in group_by(ordered, itemgetter(0)).items()
    }


def reference_digests(rows):
    return [
        {
            "conv_id": conv_id,
            "n_turns": len(turns),
            "turns_sha256": sha256(
                "".join(f"{role}\n{text}\n" for role, text in turns).encode()
            ).hexdigest(),
            "loss_chars": len(
                loss_text := "".join(
                    text for role, text in turns if role == "assistant"
                )
            ),
            "loss_sha256": sha256(loss_text.encode()).hexdigest(),
            "formatted_chars": sum(
                len(part) for turn in turns for part in TEMPLATE.parts(*turn)
            ),
        }
        for conv_id, turns in turns_by_id(rows).items()
    ]


@given(st.lists(st.tuples(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS)))
def test_template_round_trips_and_escapes_control_tokens(turns):
    assert (
        TEMPLATE.parse(
            "".join(part for turn in turns for part in TEMPLATE.parts(*turn))
        )
        == turns
    )
    assert not any(
        token in TEMPLATE.escape(text) for _, text in turns for token in CONTROL_TOKENS
    )


def test_template_rejects_ambiguous_markers_and_malformed_text():
    with pytest.raises(ValueError):
        ChatTemplate(turn_end="###")
    with pytest.raises(ValueError):
        TEMPLATE.parse("<turn>user<text>cut off")


def test_trees_deduplicate_prefixes_and_match_per_conversation_tokenization(spark):
    rows = branching_rows()
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{CHAT_TOKENIZER.path}"
    )
    conversations = turns_by_id(rows)
    trees = collect_rows(
        build_chat_trees(make_conversations_df(spark, rows), CHAT_TOKENIZER)
    )
    prefixes = {
        tuple(turns[: n + 1])
        for turns in conversations.values()
        for n in range(len(turns))
    }
    assert len(trees) == 2 and sum(len(tree["nodes"]) for tree in trees) == len(
        prefixes
    )
    assert sum(
        node["n_conversations"] for tree in trees for node in tree["nodes"]
    ) == len(rows)
    for tree in trees:
        nodes, tokens = tree["nodes"], list(zip(tree["token_ids"], tree["loss_mask"]))
        assert [node["start"] for node in nodes] + [len(tokens)] == [0] + [
            node["end"] for node in nodes
        ]
        for member in tree["members"]:
            expected_tokens = [
                (token, role == "assistant" and part_index == 1)
                for role, text in conversations.pop(member["conv_id"])
                for part_index, part in enumerate(TEMPLATE.parts(role, text))
                for token in tokenizer.encode(part).ids
            ]
            path = [nodes[member["last_node"]]]
            while path[0]["parent"] is not None:
                path.insert(0, nodes[path[0]["parent"]])
            assert path == [
                node
                for node in nodes
                if node["start"] <= path[-1]["start"] < node["subtree_end"]
            ]
            visible_indices = [
                i
                for span in (*path[-1]["ancestors"], path[-1])
                for i in range(span["start"], span["end"])
            ]
            assert [tokens[i] for i in visible_indices] == expected_tokens
            assert [tree["position_ids"][i] for i in visible_indices] == list(
                range(len(expected_tokens))
            )
    assert not conversations


@pytest.mark.parametrize(
    "limits", [TreeLimits(), TreeLimits(60, 3, 2, turns_per_block=5, part_bytes=70)]
)
def test_conversations_round_trip_regardless_of_limits(spark, tmp_path, limits):
    rows = branching_rows() + edge_case_turns()
    trees = write_table(
        build_chat_trees(
            make_conversations_df(spark, rows), CHAT_TOKENIZER, limits=limits
        ),
        str(tmp_path),
    )
    assert_same_rows(
        compute_conversation_digests(trees, CHAT_TOKENIZER), reference_digests(rows)
    )
    sizes = trees.selectExpr("tree_id", "size(members)").collect()
    assert (
        len(dict(sizes)) == len(sizes)
        and max(dict(sizes).values()) <= limits.max_members
    )


def test_common_first_turn_and_long_conversation_do_not_skew_partitions(
    spark, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    duplicates = [
        (conv_id, turn, "user", "same") for conv_id in range(3000) for turn in range(2)
    ]
    long_conversation = [(-1, turn, "user", str(turn)) for turn in range(3000)]
    limits = TreeLimits(turns_per_block=50)
    trees = build_chat_trees(
        make_conversations_df(spark, duplicates + long_conversation),
        CHAT_TOKENIZER,
        limits=limits,
    )
    turns = trees.selectExpr(
        "spark_partition_id() AS task", "explode(nodes.n_conversations) AS n"
    )
    turns_per_task = [
        n_turns for _, n_turns in turns.groupBy("task").sum("n").collect()
    ]
    assert sum(turns_per_task) == 9000 and max(turns_per_task) < 1500


def test_turn_numbers_only_affect_ordering(spark):
    def collect_trees(rows):
        return sorted(
            collect_rows(
                build_chat_trees(make_conversations_df(spark, rows), CHAT_TOKENIZER)
            ),
            key=str,
        )

    timestamped = [
        (conv_id, 1_700_000_000_000 + 90_000 * turn, *message)
        for conv_id, turn, *message in branching_rows()
    ]
    assert collect_trees(timestamped) == collect_trees(branching_rows())


@pytest.mark.parametrize(
    ("conv_id", "turn", "n_texts"),
    [(None, None, 3000), (4, 7, 1)],
    ids=["nulls", "repeats"],
)
def test_long_conversation_with_tied_turn_numbers_is_split_into_blocks(
    spark, tmp_path, conv_id, turn, n_texts
):
    rows = [(conv_id, turn, "assistant", str(i % n_texts)) for i in range(3000)] + [
        (5, 9000, "user", "hi")
    ]
    trees = build_chat_trees(
        make_conversations_df(spark, rows),
        CHAT_TOKENIZER,
        limits=TreeLimits(turns_per_block=50),
    )
    trees = write_table(trees, str(tmp_path))
    segments = {
        tuple(member[:3]) for member in trees.selectExpr("inline(members)").collect()
    }
    assert segments == {(5, 0, 0), *((conv_id, block, 0) for block in range(60))}
    assert_same_rows(
        compute_conversation_digests(trees, CHAT_TOKENIZER), reference_digests(rows)
    )


def test_empty_input_returns_no_trees(spark):
    assert compute_conversation_digests(
        build_chat_trees(make_conversations_df(spark, []), CHAT_TOKENIZER),
        CHAT_TOKENIZER,
    ).isEmpty()


def test_job_matches_reference_sql(spark, sample, tmp_path):
    result = jobs.chat_trees(spark, sample.folder, tmp_path)
    expected = query(sample, CONVERSATION_DIGESTS_SQL)
    assert result.columns == list(expected[0])
    assert_same_rows(result, expected)
