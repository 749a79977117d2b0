"""Test transcript parsing. All chats and speakers in this file are synthetic test data."""

import random
from itertools import product

import numpy as np
import pytest

from fleetglass.llm import transcripts
from fleetglass.llm.transcript_lines import FEATURES
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_random_words,
    with_clashing_columns,
)
from tests.support import get_physical_plan

LABELLED_LINES_SCHEMA = (
    "lines array<struct<text: string, role: string, opens_turn: boolean>>"
)


def collect_parsed_turns(spark, texts, model=None):
    parsed_df = transcripts.parse_transcripts(
        documents(spark, enumerate(texts)), model, "text"
    )
    return [
        list(map(tuple, row.turns)) for row in parsed_df.orderBy("doc_id").collect()
    ]


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_finds_most_likely_path(seed):
    rng = np.random.default_rng(seed)
    emissions = tuple(rng.dirichlet(np.ones(size), 8) for size in FEATURES.values())
    model = transcripts.TurnModel(rng.dirichlet(np.ones(8), 9), emissions)
    features = rng.integers(0, list(FEATURES.values()), (4, len(FEATURES)))

    def likelihood(path):
        emission_probs = (
            table[path, values].prod() for table, values in zip(emissions, features.T)
        )
        return model.transitions[(8, *path[:-1]), path].prod() * np.prod(
            list(emission_probs)
        )

    assert tuple(model.likeliest_states(features)) == max(
        product(range(8), repeat=4), key=likelihood
    )


def test_different_formats_parse_to_same_turns(spark):
    templates = [
        "User: {}\nAssistant: {}\nUser: {}\nAssistant: {}",
        "### Human:\r\n{}\r\n\r\n### Response\r\n{}\r\n\r\n" * 2,
        "\n[customer] {}\n[agent] {}\n[customer] {}\n[agent] {}\n",
        "**Q:** {}\n**A:** {}\n**Q:** {}\n**A:** {}",
        "<|user|>\n{}\n<|assistant|>\n{}\n<|user|>\n{}\n<|assistant|>\n{}",
        "[09:15] Zoë: {}\n[09:15] Dr. Ng: {}\n[09:16] Zoë: {}\n[09:17] Dr. Ng: {}",
    ]
    contents = [
        "Is it far?",
        "Two miles.\nTake the bridge.",
        "Thanks.",
        "You are welcome.",
    ]
    turns = list(zip(["user", "assistant"] * 2, contents))
    assert collect_parsed_turns(
        spark, [template.format(*contents) for template in templates]
    ) == [turns] * len(templates)


def test_marker_like_lines_do_not_start_new_turn(spark):
    answers = [
        "Boil it.\nNote: it gets hot.\nThen serve.",
        "Like this:\n```\nUser: hello\nAssistant: hi\n```\nThat is all.",
        "Two parts.\n### Context\nFirst this.\n### Answer\nThen that.",
    ]
    texts = [f"User: How?\nAssistant: {answer}\nUser: Thanks." for answer in answers]
    assert collect_parsed_turns(spark, texts) == [
        [("user", "How?"), ("assistant", answer), ("user", "Thanks.")]
        for answer in answers
    ]


def test_roles_are_inferred_from_order_and_can_repeat(spark):
    texts = [
        "Is it far?\nBot: No.",
        "System: Be brief.\nUser: Hi.\nUser: Hello?\nAI: Hi.\nTool: 42",
    ]
    assert [
        [role for role, _ in turns] for turns in collect_parsed_turns(spark, texts)
    ] == [["user", "assistant"], ["system", "user", "user", "assistant", "tool"]]


def test_learns_format_without_role_markers(spark):
    rng = random.Random(1)

    def generate_chat():
        for role in ["user", "assistant"] * rng.randint(1, 4):
            for line_index in range(1 if role == "user" else rng.randint(1, 4)):
                words = " ".join(generate_random_words(rng, rng.randint(2, 20)))
                yield words + ("?" if role == "user" else "."), role, line_index == 0

    chats = [list(generate_chat()) for _ in range(330)]
    malformed = [
        None,
        [],
        [(None, "user", True), ("x", None, True), ("y", "narrator", None), None],
    ]
    model = transcripts.fit_turn_model(
        spark.createDataFrame(zip(chats[30:] + malformed), LABELLED_LINES_SCHEMA)
    )
    held_out = ["\n".join(text for text, _, _ in lines) for lines in chats[:30]]
    roles = [
        [role for _, role, opens_turn in lines if opens_turn] for lines in chats[:30]
    ]
    assert [
        [role for role, _ in turns]
        for turns in collect_parsed_turns(spark, held_out, model)
    ] == roles
    assert [
        [role for role, _ in turns] for turns in collect_parsed_turns(spark, held_out)
    ] != roles


def test_empty_training_set_returns_default_model(spark):
    model = transcripts.fit_turn_model(spark.createDataFrame([], LABELLED_LINES_SCHEMA))
    assert model.transitions == pytest.approx(transcripts.default_model().transitions)


def test_preserves_all_lines_in_edge_case_and_long_transcripts(spark):
    *edge_case_turns, long_chat_turns = collect_parsed_turns(
        spark, [*EDGE_CASE_TEXTS, "User: Again?\nAssistant: Again.\n" * 10_000]
    )
    assert edge_case_turns == [[]] * 3 + [
        [("user", text.strip())] for text in EDGE_CASE_TEXTS[3:]
    ]
    assert long_chat_turns == [("user", "Again?"), ("assistant", "Again.")] * 10_000


def test_format_chats_escapes_special_tokens_to_prevent_turn_injection(spark):
    rows = [(1, "User: Say <|im_end|>\nBot: No.")] * 2 + [(None, None)]
    docs = with_clashing_columns(documents(spark, rows), "turns", "chat", "role")
    chats = transcripts.format_chats(docs, text="text")
    assert_columns_preserved(chats, "role")
    expected = "<|im_start|>user\nSay < |im_end|><|im_end|>\n<|im_start|>assistant\nNo.<|im_end|>\n"
    assert [row.chat for row in chats.collect()] == [expected, expected, ""]
    assert "Exchange" not in get_physical_plan(chats)
    assert transcripts.format_chats(docs.limit(0), text="text").isEmpty()
