"""Format the top-ranked branches of reply trees as training conversations, and parse them back."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.reply_trees import select_top_branches

_CONTROL_STRING = re.compile(r"[<\[][^<>\[\]\\]+[>\]]")


@dataclass(frozen=True)
class ChatTemplate:
    """Chat template that renders each turn as `begin`, role, `separator`, text and `end`.

    Escaped text never contains these three markers or the `reserved` strings, which other tokenizers
    treat as control tokens. All are bracketed, so none can form across a text/marker boundary. Loss is
    computed on the text of `loss_role` turns, including the end marker if `learn_end` is set.
    """

    begin: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    loss_role: str = "assistant"
    learn_end: bool = False

    def __post_init__(self):
        if (
            not all(map(_CONTROL_STRING.fullmatch, self.controls))
            or len({self.begin, self.separator, self.end}) < 3
        ):
            raise ValueError(
                "markers must differ, and control strings must look like <this> or [this]"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.begin, self.separator, self.end, *self.reserved

    def escape(self, text: Column) -> Column:
        r"""Insert a backslash after the first character of each control string: `</s>` becomes `<\/s>`.

        Already escaped control strings get another backslash, so escaping is reversible. Other text is unchanged.
        """
        return F.regexp_replace(F.coalesce(text, F.lit("")), self._opening(), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Undo `escape`."""
        return F.regexp_replace(text, self._opening() + r"\\", "$1")

    def turns(self, conversation: Column) -> Column:
        """Parse a formatted conversation into its original (role, text) turns."""

        def parse_turn(turn: Column) -> Column:
            content = F.substr(turn, F.lit(len(self.begin) + 1))
            role, text = (
                self.unescape(F.substring_index(content, self.separator, side))
                for side in (1, -1)
            )
            return F.struct(role.alias("role"), text.alias("text"))

        return F.transform(
            F.array_remove(F.split(conversation, rf"\Q{self.end}\E"), ""), parse_turn
        )

    def loss_texts(self, conversation: Column, spans: Column) -> Column:
        """Extract the unescaped text of each span in a formatted conversation."""

        def extract_spans(encoded: Column) -> Column:
            return F.transform(
                spans,
                lambda span: F.substring(encoded, span.start + 1, span["length"]).cast(
                    "string"
                ),
            )

        # Wrap in a single-element array so the binary cast runs once rather than once per span.
        return F.transform(
            F.transform(F.array(conversation.cast("binary")), extract_spans)[0],
            self.unescape,
        )

    def _opening(self) -> str:
        """Build a regex that captures the first character of an escaped or unescaped control string."""
        alternatives = "|".join(
            rf"(?<=\{control[0]})\\*+\Q{control[1:]}\E" for control in self.controls
        )
        return rf"([<\[])(?={alternatives})"


def format_conversations(
    messages: DataFrame, template: ChatTemplate = ChatTemplate(), top_k: int = 1
) -> DataFrame:
    """Format the `top_k` best branches of each reply tree as (tree_id, rank, score, text, loss_spans) rows.

    See `select_top_branches` for the input schema and edge cases, and `turns_to_reply_trees` for flat logs.
    A null role or text is treated as empty. Loss spans give the `start` and `length`, in UTF-8 bytes, of
    the text that contributes to the loss. Trees may be any size, but each branch becomes a single value
    and must fit in a task's memory.
    """
    turns = select_top_branches(messages, top_k)
    conversation_keys = ["tree_id", "rank"]
    header = F.concat(
        F.lit(template.begin), template.escape(F.col("role")), F.lit(template.separator)
    )
    turn = F.concat("head", template.escape(F.col("text")), F.lit(template.end))
    running_window = (
        Window.partitionBy(*conversation_keys)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    body_length = F.octet_length("turn") - F.octet_length("head")
    span = F.struct(
        (F.sum(F.octet_length("turn")).over(running_window) - body_length)
        .cast("int")
        .alias("start"),
        (body_length - (0 if template.learn_end else len(template.end.encode()))).alias(
            "length"
        ),
    )
    return (
        turns.withColumn("head", header)
        .withColumn("turn", turn)
        .withColumn("span", F.when(F.col("role") == template.loss_role, span))
        .groupBy(*conversation_keys)
        .agg(
            F.max("score").alias("score"),
            F.array_join(
                F.sort_array(F.collect_list(F.struct("position", "turn")))["turn"], ""
            ).alias("text"),
            F.sort_array(F.collect_list("span")).alias("loss_spans"),
        )
    )


def describe_conversations(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and return counts and digests for validation against the source.

    `turns_sha256` hashes each turn's role and text, each followed by a newline. `loss_chars` and
    `loss_sha256` cover the unescaped text of the loss spans, concatenated without a separator.
    """
    parsed = conversations.select(
        F.col("tree_id").alias("conv_id"),
        template.turns(F.col("text")).alias("turns"),
        F.array_join(template.loss_texts(F.col("text"), F.col("loss_spans")), "").alias(
            "loss"
        ),
        F.length("text").cast("long").alias("formatted_chars"),
    )
    return parsed.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        r"sha2(array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), ''), 256) AS turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "formatted_chars",
    )
