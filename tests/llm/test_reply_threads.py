"""Tests for reply threading based on quoted text. All messages are synthetic."""

from flightmart.llm.reply_threads import format_conversations, link_replies
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import generate_text, with_conflicting_columns

MESSAGE_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}
THREAD_MESSAGES = [
    "Which gate is it? I arrive at noon.",
    "Is there a lounge nearby?",
    "On Monday, Kim wrote:\r\n> which GATE\r\n> is it?\r\n\r\nGate twelve, I think.",
    "Upstairs, where 2 > 1.\n\n > Is there a lounge nearby?",
    ">> Which gate is it? I arrive at noon.\n> Gate twelve, I think.\nIt moved to nine.",
    "> I arrive at noon.\nThen hurry.\n> Nobody ever said this sentence.\nReally.",
    "> A remark that only comes later.\nHow odd.",
    "A remark that only comes later.",
]


def messages(spark, rows: list[tuple]):
    return with_conflicting_columns(make_df(spark, MESSAGE_SCHEMA, rows)).repartition(3)


def test_infers_reply_order_from_nested_partial_and_rewrapped_quotes(spark):
    rows = [(1, turn, "user", text) for turn, text in enumerate(THREAD_MESSAGES)]
    linked_df = link_replies(
        messages(spark, [*rows, (2, 9, "user", f"> {THREAD_MESSAGES[0]}\nElsewhere.")])
    )
    assert collect_sorted_rows(
        linked_df, "turn", "reply_to", "thread", "depth", "text"
    ) == [
        (0, None, 0, 0, THREAD_MESSAGES[0]),
        (1, None, 1, 0, THREAD_MESSAGES[1]),
        (2, 0, 0, 1, "Gate twelve, I think."),
        (3, 1, 1, 1, "Upstairs, where 2 > 1."),
        (4, 2, 0, 2, "It moved to nine."),
        (5, 0, 0, 1, "Then hurry.\nReally."),
        (6, None, 6, 0, "How odd."),
        (7, None, 7, 0, THREAD_MESSAGES[7]),
        (9, None, 9, 0, "Elsewhere."),
    ]
    first_conv, second_conv = (
        format_conversations(linked_df).orderBy("conv_id").collect()
    )
    assert [message.turn for message in first_conv.messages] == [0, 2, 5, 4, 1, 3, 6, 7]
    assert (first_conv.n_messages, first_conv.n_replies) == (8, 4)
    assert second_conv.text == "<|im_start|>user\nElsewhere.<|im_end|>\n"


def test_handles_nulls_duplicates_tied_turns_and_very_long_messages(spark):
    long_text = "\n".join(f"{generate_text(seed, 8)}." for seed in range(5000))
    rows = [
        (None, 0, None, "Does anybody read this?"),
        (None, 0, None, "Does anybody read this?"),
        (None, None, "user", "> Does anybody read this?"),
        (1, 0, "user", None),
        (1, 0, "user", long_text),
        (
            1,
            1,
            "user",
            "> "
            + long_text.replace("\n", "\n> ")
            + "\n"
            + ">" * 50_000
            + "\nToo long.",
        ),
    ]
    linked_df = link_replies(messages(spark, rows))
    assert collect_sorted_rows(linked_df, "conv_id", "turn", "reply_to", "text") == [
        (1, 0, None, ""),
        (1, 0, None, long_text),
        (1, 1, 0, "Too long."),
        (None, 0, None, "Does anybody read this?"),
        (None, None, 0, ""),
    ]
    null_id_conv = format_conversations(linked_df).where("conv_id is null").first()
    assert (
        null_id_conv.text
        == "<|im_start|>unknown\nDoes anybody read this?<|im_end|>\n<|im_start|>user\n<|im_end|>\n"
    )


def test_splits_long_chain_and_skewed_turn_into_ordered_bounded_parts(spark):
    chain_rows = [
        (
            1,
            turn,
            "user",
            f"> {generate_text(turn - 0.5, 6)}\n{generate_text(turn + 0.5, 6)}",
        )
        for turn in range(70)
    ]
    same_turn_rows = [(1, 70, "user", generate_text(seed, 6)) for seed in range(100)]
    linked_df = link_replies(messages(spark, chain_rows + same_turn_rows))
    assert collect_sorted_rows(linked_df.where("turn < 70"), "thread", "depth") == [
        (0, depth) for depth in range(70)
    ]
    parts = format_conversations(linked_df, part_turns=16).orderBy("part").collect()
    assert max(part.n_messages for part in parts) <= 32
    assert [message.turn for part in parts for message in part.messages] == [
        *range(70),
        *[70] * 100,
    ]
