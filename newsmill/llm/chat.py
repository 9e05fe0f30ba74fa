"""Chat formatting with one training example per assistant reply."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_max,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    create_map,
    explode,
    format_string,
    get,
    inline,
    isnull,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    zip_with,
)

from newsmill.functions.evaluation import evaluate_once
from newsmill.llm.columns import text_or_empty

ASSISTANT = "assistant"

# Output size is quadratic in conversation length, so long conversations are split across tasks.
_EXAMPLES_PER_CHUNK = 16

_ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("[REPLY]", "</s>"),
}


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format's control tokens and the rules for escaping them in message text.

    Escaping doubles each backslash and inserts a backslash after the first character of each
    control token. For example, ``</s>`` becomes ``<\\/s>``, which a tokenizer will not mistake for
    the control token.
    """

    begin: str = "<s>"
    marks: Mapping[str, tuple[str, str]] = field(default_factory=_ROLE_DELIMITERS.copy)
    """Opening and closing delimiters for each role."""
    other_marks: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    """Delimiters for any other role: before the role name, before the text and after the text."""

    def __post_init__(self) -> None:
        first_chars = {token[:1] for token in self.controls}
        if ASSISTANT not in self.marks:
            raise ValueError("a template needs marks for the assistant")
        if any(
            len(c) < 2 or "\\" in c or first_chars & set(c[1:]) for c in self.controls
        ):
            raise ValueError(
                "control strings must be unable to overlap, and hold no backslash"
            )

    @property
    def controls(self) -> list[str]:
        return [
            self.begin,
            *self.other_marks,
            *(m for pair in self.marks.values() for m in pair),
        ]

    def escape(self, text: Column) -> Column:
        for token in ("\\", *self.controls):
            text = replace(text, lit(token), lit(f"{token[0]}\\{token[1:]}"))
        return text

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def format_turn(self, role: Column, text: Column) -> Column:
        role_prefix, text_prefix, text_suffix = map(lit, self.other_marks)
        fallback = array(
            concat(role_prefix, self.escape(role), text_prefix), text_suffix
        )
        delimiters = coalesce(
            _look_up({r: list(m) for r, m in self.marks.items()}, role), fallback
        )
        return concat(delimiters[0], self.escape(text), delimiters[1])

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted example into an array of turns with ``role`` and ``text`` fields."""
        role_prefix, text_prefix, text_suffix = self.other_marks
        role_by_opening = {opening: role for role, (opening, _) in self.marks.items()}
        custom_role_pattern = f"{re.escape(role_prefix)}(.*?){re.escape(text_prefix)}"
        closing_pattern = _regex_alternation(
            [text_suffix, *(closing for _, closing in self.marks.values())]
        )
        plain_text_pattern = (
            f"[^{re.escape(''.join({token[0] for token in self.controls}))}]++"
        )
        content_pattern = f"((?:{plain_text_pattern}|(?!{closing_pattern}).)*+)"
        pattern = lit(
            f"(?s)({_regex_alternation(role_by_opening)}|{custom_role_pattern}){content_pattern}(?:{closing_pattern})"
        )

        def parse_turn(opening: Column, text: Column) -> Column:
            custom_role = self.unescape(
                regexp_extract(opening, f"(?s){custom_role_pattern}", 1)
            )
            role = coalesce(_look_up(role_by_opening, opening), custom_role)
            return struct(role.alias("role"), self.unescape(text).alias("text"))

        openings, texts = (
            regexp_extract_all(formatted, pattern, group) for group in (1, 3)
        )
        return zip_with(openings, texts, parse_turn)


def expand_replies(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    train_on_closing: bool = True,
    keep_unanswered: bool = False,
) -> DataFrame:
    """Build one training example per assistant reply, with all preceding turns as context.

    Expects the columns ``conv_id, turn, role, text``. Returns ``conv_id``, ``n_turns`` (turns in
    the example), ``is_complete`` (whether it covers the whole conversation), ``text``, and the loss
    mask as ``loss_start`` (zero-based offset in code points) and ``loss_length``. The mask covers
    only the last reply, including its closing delimiter if ``train_on_closing`` is set. With
    ``keep_unanswered``, a conversation that does not end in a reply produces one extra example,
    which is complete and has an empty mask.

    A null text or role is treated as empty. Null turn numbers sort last, and ties are broken by
    role and text. Duplicate rows become repeated turns, and rows with a null ``conv_id`` form one
    conversation. Other columns are ignored. Each conversation is collected into a single row,
    which its last example requires anyway.
    """
    sortable_turn = struct(
        isnull("turn"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    conversations = turns.groupBy("conv_id").agg(
        collect_list(sortable_turn).alias("turns")
    )

    def build_target(turn: Column, index: Column) -> Column:
        is_reply = turn["role"] == ASSISTANT
        is_last = index + 1 == size("turns")
        fields = (
            index.alias("before"),
            is_reply.alias("is_reply"),
            is_last.alias("is_complete"),
        )
        return when(is_reply | (is_last & lit(keep_unanswered)), struct(*fields))

    formatted_turns = transform(
        "turns", lambda turn: template.format_turn(turn["role"], turn["text"])
    )
    formatted = (
        conversations.withColumn("turns", evaluate_once(sort_array("turns")))
        .withColumn(
            "targets", evaluate_once(array_compact(transform("turns", build_target)))
        )
        .withColumn("turns", evaluate_once(formatted_turns))
    )
    examples = _split_long_conversations(formatted).select(
        "conv_id", "turns", inline("targets")
    )

    opening, closing = template.marks[ASSISTANT]
    excluded_length = len(opening) + (0 if train_on_closing else len(closing))
    with_context = examples.withColumns(
        {
            "context": concat_ws(
                "", lit(template.begin), F.slice("turns", 1, col("before"))
            ),
            "last": get("turns", "before"),
        }
    )
    is_reply = col("is_reply").cast("int")
    return with_context.select(
        "conv_id",
        (col("before") + 1).alias("n_turns"),
        "is_complete",
        concat("context", "last").alias("text"),
        (length("context") + is_reply * len(opening)).alias("loss_start"),
        (is_reply * (length("last") - excluded_length)).alias("loss_length"),
    )


def audit_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation checksums from the examples for reconciliation with the source.

    ``n_turns`` and ``turns_sha256`` (over role, newline, text and newline per turn) come from
    parsing the complete example, and are null if there is none. ``loss_chars`` and ``loss_sha256``
    cover the unescaped text of all loss masks in order. ``formatted_chars`` is the total length of
    all examples.
    """
    loss_span = substring("text", col("loss_start") + 1, col("loss_length"))
    parsed = examples.select(
        "conv_id",
        when(col("is_complete"), template.parse(col("text"))).alias("turns"),
        struct("n_turns", template.unescape(loss_span).alias("text")).alias("reply"),
        length("text").alias("characters"),
    )
    lines = transform(
        "turns", lambda t: format_string("%s\n%s\n", t["role"], t["text"])
    )
    loss_text = array_join(sort_array(collect_list("reply"))["text"], "")
    return parsed.groupBy("conv_id").agg(
        F.max(array_size("turns")).cast("bigint").alias("n_turns"),
        F.max(sha2(array_join(lines, ""), 256)).alias("turns_sha256"),
        length(loss_text).cast("bigint").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        F.sum("characters").alias("formatted_chars"),
        count("*").alias("n_examples"),
    )


def _split_long_conversations(conversations: DataFrame) -> DataFrame:
    """Chunk and repartition long conversations' targets, keeping the turns each chunk needs."""
    is_long = size("targets") > _EXAMPLES_PER_CHUNK
    chunk_starts = sequence(lit(1), size("targets"), lit(_EXAMPLES_PER_CHUNK))
    chunks = transform(
        chunk_starts, lambda start: F.slice("targets", start, _EXAMPLES_PER_CHUNK)
    )
    chunked = (
        conversations.filter(is_long)
        .withColumn("targets", explode(chunks))
        .withColumn("turns", F.slice("turns", 1, array_max("targets.before") + 1))
        .repartition("conv_id", size("turns"))
    )
    return conversations.filter(~is_long).unionByName(chunked)


def _regex_alternation(strings: Iterable[str]) -> str:
    return "|".join(map(re.escape, strings))


def _look_up(mapping: Mapping, key: Column) -> Column:
    entries = (lit(item) for entry in mapping.items() for item in entry)
    return try_element_at(create_map(*entries), key)
