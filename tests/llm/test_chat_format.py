"""Round-trip tests for chat formatting. All turns and attachment references are synthetic."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from growthmill.llm import bpe
from growthmill.llm.chat_format import chat_report, format_chats, parse_chats
from growthmill.llm.chat_parts import (
    Audio,
    ChatFormat,
    Document,
    AttachmentTokenEstimator,
    Image,
    ChatTemplate,
)
from growthmill.llm.tables import read_table
from tests.llm.chats import (
    expected_round_trip,
    group_and_sort_turns,
    edge_case_turns,
    create_turns_df,
)
from tests.llm.corpus import add_conflicting_columns
from tests.llm.test_bpe import build_encoder_pair, read_ranks
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
)

TYPED_TURNS_SCHEMA = """conv_id bigint, turn int, role string, parts array<struct<
    type: string, text: string, uri: string, width: bigint, height: int, seconds: double>>"""
PIPE_TOKEN_TEMPLATE = ChatTemplate(
    "<|start|>", "<|sep|>", "<|end|>", "<|img|>", "<|wav|>", "<|doc|>", ("aa",)
)


def assert_round_trips(chats, rows):
    expected = [
        expected_round_trip(*conversation)
        for conversation in group_and_sort_turns(rows).items()
    ]
    assert_same_rows([row[:5] for row in chat_report(chats).collect()], expected)


@pytest.mark.parametrize("template", [ChatTemplate(), PIPE_TOKEN_TEMPLATE])
@given(st.data())
def test_escapes_all_control_strings_reversibly(template, data):
    controls = [*template.markers, *template.reserved]
    fragments = [
        *controls,
        *(control[:3] for control in controls),
        *(control[3:] for control in controls),
    ]
    role, text = (
        "".join(
            data.draw(st.lists(st.sampled_from([*fragments, "\\", "\n", "a", "🌿"])))
        )
        for _ in "12"
    )
    assert not any(control in template.escape(text) for control in controls)
    turn = template.turn_start + template.escape(role) + template.body_start
    turn += template.escape(text) + template.image + template.turn_end
    assert template.parse(2 * turn) == 2 * [(role, text)]


@pytest.mark.parametrize("marker", ["#", "a\\b", "<turn>x", "<image>", "[<]", "## "])
def test_rejects_ambiguous_markers(marker):
    with pytest.raises(ValueError):
        ChatTemplate(turn_end=marker)


def test_attachment_token_estimates_scale_with_size():
    sizes = [(28, 28), (29, 56), (8960, 4480), (None, -1), (2**31 - 1, 1)]
    assert [
        AttachmentTokenEstimator().of_image(Image("", *size)) for size in sizes
    ] == [1, 4, 512, 1024, 32]
    durations = [0.01, 2.0, None, -1.0, float("nan"), float("inf")]
    assert [
        AttachmentTokenEstimator().of_audio(Audio("", duration))
        for duration in durations
    ] == [1, 50, *[750] * 4]
    assert [
        AttachmentTokenEstimator().of_document(Document("", n)) for n in (3, None, -2)
    ] == [768, 256, 256]


def test_typed_parts_become_placeholders_in_order(spark):
    user_parts = [
        {"text": "🌿 <ima"},
        {"type": "text", "text": "ge>?"},
        {"type": "image", "uri": "pics/1.png", "width": 56, "height": 28},
        None,
        {"type": "audio", "uri": "clips/1.wav", "seconds": 0.2},
    ]
    assistant_parts = [{"text": "See"}, {"type": "spreadsheet"}, {"text": "é."}]
    rows = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (1, 2, "assistant", None),
    ]
    turns = create_df(spark, TYPED_TURNS_SCHEMA, rows)
    (chat,) = parse_chats(format_chats(turns, "parts")).collect()
    assert chat.formatted == (
        "<turn>user<says>🌿 <\\image>?<image><audio></turn>"
        "<turn>assistant<says>See<document>é.</turn><turn>assistant<says></turn>"
    )
    assert [chat.formatted[start:end] for start, end in chat.loss_spans] == [
        "See",
        "é.",
    ]
    assert list(map(tuple, chat.attachments)) == [
        (0, "image", "pics/1.png", 27, 20, 2),
        (0, "audio", "clips/1.wav", 34, 22, 5),
        (1, "document", None, 72, 42, 256),
    ]
    assert chat.n_tokens == 42 + 256 + 3 + 1 + 12
    assert [turn.text for turn in chat.turns] == ["🌿 <image>?", "Seeé.", ""]

    chat_format = ChatFormat(
        PIPE_TOKEN_TEMPLATE, learnt_roles=("user",), learn_turn_end=True
    )
    (chat,) = parse_chats(
        format_chats(turns, "parts", chat_format), PIPE_TOKEN_TEMPLATE
    ).collect()
    assert chat.loss_text == "🌿 <image>?<|end|>"


def test_sample_conversations_round_trip_with_correct_token_counts(spark, data_dir):
    turns = read_table(spark, data_dir, "conversations")
    codec, encode = build_encoder_pair(read_ranks(bpe.RANKS_FILE))
    chats = format_chats(turns, codec=codec)
    plan = get_physical_plan(chat_report(chats))
    assert plan.count("Exchange") == plan.count("flatten(") == plan.count("read(") == 1
    assert_round_trips(
        chats, collect_sorted_rows(turns, "conv_id", "turn", "role", "text")
    )
    for formatted, n_tokens in collect_sorted_rows(chats, "formatted", "n_tokens"):
        texts = re.split("|".join(ChatTemplate().markers), formatted)
        assert n_tokens == len(texts) - 1 + sum(len(encode(text)) for text in texts)


@pytest.mark.parametrize("segment_turns", [3, 1000])
def test_edge_case_rows_round_trip_across_segment_sizes(
    spark, large_scale, segment_turns
):
    rows = [
        *edge_case_turns(),
        (104, 0, "<says>\\", "\\"),
        (104, 1, "assistant", "\\### User: </turn>"),
    ]
    turns = add_conflicting_columns(
        create_turns_df(spark, rows), "parts", "turns", "chat", "formatted", "size"
    )
    chats = format_chats(turns, segment_turns=segment_turns)
    assert_round_trips(chats, rows)
    assert (
        max(text.count("<turn>") for (text,) in collect_sorted_rows(chats, "formatted"))
        <= segment_turns
    )


def test_token_ids_and_loss_mask_match_per_turn_encoding(spark):
    rows = [
        *edge_case_turns(),
        (104, 0, "assistant", "</turn>"),
        (104, 1, "<image>", "<turn>"),
    ]
    codec, encode = build_encoder_pair(ranks := read_ranks(bpe.RANKS_FILE))
    turn_start_id, body_start_id, turn_end_id = (
        max(ranks.values()) + n for n in (1, 2, 3)
    )
    chats = format_chats(
        create_turns_df(spark, rows), codec=codec, segment_turns=7, with_tokens=True
    )
    actual = {conv_id: [] for conv_id, *_ in rows}
    for chat in chats.orderBy("segment").collect():
        assert len(chat.token_ids) == chat.n_tokens
        actual[chat.conv_id] += zip(chat.token_ids, chat.loss_mask, strict=True)
    for conv_id, turns in group_and_sort_turns(rows).items():
        expected, escape = [], ChatTemplate().escape
        for _, role, text in turns:
            expected += [
                (token, False)
                for token in (turn_start_id, *encode(escape(role)), body_start_id)
            ]
            expected += [(token, role == "assistant") for token in encode(escape(text))]
            expected.append((turn_end_id, False))
        assert actual[conv_id] == expected


def test_placeholder_is_single_token_excluded_from_loss(spark):
    parts = [{"text": "é"}, {"type": "audio", "seconds": 1e9}, {"text": "!"}]
    turns = create_df(spark, TYPED_TURNS_SCHEMA, [(1, 0, "a", parts)])
    chat_format = ChatFormat(learnt_roles=("a",), learn_turn_end=True)
    (chat,) = format_chats(turns, "parts", chat_format, with_tokens=True).collect()
    assert chat.token_ids == [256, *b"a", 257, *"é".encode(), 260, *b"!", 258]
    assert chat.loss_mask == [False, False, False, True, True, False, True, True]
    assert chat.n_tokens == 7 + 25 * 10**9


def test_empty_input_returns_empty_report(spark):
    assert chat_report(format_chats(create_turns_df(spark, []))).collect() == []
