import hashlib
import random

import pytest
from pyspark.sql.functions import col

from newsmill.llm.chat import ChatTemplate, audit_examples, expand_replies
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import to_multiset

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_loss_mask_covers_only_final_reply_of_each_example(spark):
    # Synthetic conversation.
    roles = ["system", "user", "assistant", "user", "assistant", "user"]
    texts = ["Be brief", "Hi", "Hello", "Say </s>", "No", "Bye"]
    turns_df = spark.createDataFrame(
        [(1, *turn) for turn in zip(range(6), roles, texts)], SCHEMA
    )
    first, second = expand_replies(turns_df).orderBy("n_turns").collect()
    assert first.text == "<s>[SYS]Be brief[/SYS][INST]Hi[/INST][REPLY]Hello</s>"
    assert second.text == first.text + r"[INST]Say <\/s>[/INST][REPLY]No</s>"
    loss_texts = [
        row.text[row.loss_start :][: row.loss_length] for row in (first, second)
    ]
    assert loss_texts == ["Hello</s>", "No</s>"]


def test_random_conversations_round_trip(spark):
    # Synthetic random turns containing many complete and partial control tokens.
    rng = random.Random(2)
    fragments = [
        *ChatTemplate().controls,
        *EDGE_CASE_TEXTS[1:],
        "\\",
        "<",
        "[",
        "/s>",
        "INST]",
        "$1",
        "%s",
        "\n",
    ]
    roles = ["user", "assistant", "assistant", "system", None, "tool[TEXT]\\"]

    def generate_turn_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8))) or None

    turn_counts = {None: 3, 0: 150, **{n: rng.randint(1, 6) for n in range(1, 60)}}
    rows = [
        (
            conv_id,
            rng.choice([turn, turn, 2, None]),
            rng.choice(roles),
            generate_turn_text(),
        )
        for conv_id, num_turns in turn_counts.items()
        for turn in range(num_turns)
    ]
    rows += [*rows[-5:], (70, 0, "assistant", "long \\ </s>" * 50_000)]
    turns_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "turns", "targets", "before"
    )
    examples_df = expand_replies(turns_df, train_on_closing=False, keep_unanswered=True)

    def compute_expected_audit(conv_id):
        turns = [
            (n is None, n, r or "", t or "") for c, n, r, t in rows if c == conv_id
        ]
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        hashes = [
            hashlib.sha256(part.encode()).hexdigest()
            for part in (transcript, loss_text)
        ]
        return conv_id, len(turns), hashes[0], len(loss_text), hashes[1]

    audit_df = audit_examples(examples_df)
    assert set(to_multiset(audit_df, *audit_df.columns[:5])) == {
        compute_expected_audit(row[0]) for row in rows
    }
    escaped_rows = (
        turns_df.select(ChatTemplate().escape(col("text"))).dropna().collect()
    )
    assert not any(
        control in text
        for (text,) in escaped_rows
        for control in ChatTemplate().controls
    )


def test_empty_input_returns_no_examples(spark):
    assert (
        audit_examples(expand_replies(spark.createDataFrame([], SCHEMA))).count() == 0
    )


def test_rejects_overlapping_control_tokens():
    with pytest.raises(ValueError):
        ChatTemplate(begin="<<s>")
