"""Chat formatting: conversations to marked-up training text with loss flags, and back.

A template states the marks around a turn, the roles that are trained on and
which role may follow which.  The same transitions drive a small state machine
over each conversation's roles.  Everything is a Spark expression.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = ""


@dataclass(frozen=True)
class ChatTemplate:
    """``before_role``, the role, ``after_role``, the text, ``end``.

    ``follows`` maps a role to the roles that may come next; START stands for
    the beginning.  ``trained`` roles have their texts under the loss mask.
    ``end`` and ``after_role`` must start with two different characters, so
    that a backslash between them hides the mark; ``after_role`` may also be a
    single one.  None of these characters is a backslash.
    """

    follows: Mapping[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    trained: tuple[str, ...] = ("assistant",)
    before_role: str = "<|turn:"
    after_role: str = "|>\n"
    end: str = "<|end|>\n"

    def __post_init__(self) -> None:
        for mark, least in ((self.end, 2), (self.after_role, 1)):
            if len(mark) < least or "\\" in mark[:2] or mark[:1] == mark[1:2]:
                raise ValueError(f"texts can't hide the mark {mark!r}: it must start with two different characters other than a backslash")

    def _hidden_in_texts(self) -> list[str]:
        """Character pairs that no text may hold: one of each mark that starts or ends a turn."""
        opening = next((a + b for a, b in zip(self.before_role, self.before_role[1:]) if a != b and "\\" not in a + b), self.end[:2])
        return list(dict.fromkeys((self.end[:2], opening)))

    def escape(self, text: Column) -> Column:
        """Put a backslash into every pair that marks need, and one more where some are there already."""
        for pair in self._hidden_in_texts():
            text = _part(text, pair)
        return text

    def unescape(self, text: Column) -> Column:
        for pair in reversed(self._hidden_in_texts()):
            text = _rejoin(text, pair)
        return text

    def escape_role(self, role: Column) -> Column:
        if len(self.after_role) == 1:
            return F.replace(F.replace(role, F.lit("\\"), F.lit("\\b")), F.lit(self.after_role), F.lit("\\e"))
        return _part(role, self.after_role[:2])

    def unescape_role(self, role: Column) -> Column:
        if len(self.after_role) == 1:
            return F.replace(F.replace(role, F.lit("\\e"), F.lit(self.after_role)), F.lit("\\b"), F.lit("\\"))
        return _rejoin(role, self.after_role[:2])

    def turn_pattern(self) -> str:
        """Reads one turn back: its role and its text."""
        before, after, end = (re.escape(mark) for mark in (self.before_role, self.after_role, self.end))
        return f"(?s){before}(.*?){after}(.*?){end}"


def _part(text: Column, pair: str) -> Column:
    a, b = pair
    return F.regexp_replace(text, rf"{re.escape(a)}(\\*){re.escape(b)}", rf"{_literal(a)}\\$1{_literal(b)}")


def _rejoin(text: Column, pair: str) -> Column:
    a, b = pair
    return F.regexp_replace(text, rf"{re.escape(a)}\\(\\*){re.escape(b)}", f"{_literal(a)}$1{_literal(b)}")


def _literal(char: str) -> str:
    return "\\$" if char == "$" else char


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation from rows of (conv_id, turn, role, text).

    Returns conv_id, order_valid (every role may follow the one before it),
    segments (array of text and loss) and formatted, their concatenation.
    Control strings inside texts are escaped, so :func:`read_chats` gives back
    every role and text.

    Turns go by number, and those with equal numbers by role and text, nulls
    first; repeated rows are repeated turns.  A null role or text counts as
    empty, and an unknown or empty role makes the order invalid.  Rows without
    a conv_id form one conversation.  An empty table gives an empty result,
    and other columns are ignored.  A conversation is one value, so its size
    is bounded by that of a row.
    """
    ordered = (turns.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("t"))
               .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns")))

    def segments(t: Column) -> Column:
        def part(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(part(F.concat(F.lit(template.before_role), template.escape_role(t["role"]), F.lit(template.after_role)), F.lit(False)),
                       part(template.escape(t["text"]), t["role"].isin(*template.trained)),
                       part(F.lit(template.end), F.lit(False)))

    allowed = F.array(*(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, after in template.follows.items() for b in after))
    roles = F.transform("turns", lambda t: t["role"])
    pairs = F.zip_with(F.concat(F.array(F.lit(START)), F.slice(roles, 1, F.size(roles) - 1)), roles,
                       lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    return (ordered.select("conv_id", F.forall(pairs, lambda p: F.array_contains(allowed, p)).alias("order_valid"),
                           F.flatten(F.transform("turns", segments)).alias("segments"))
            .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), "")))


def read_chats(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Read formatted conversations back: conv_id, order_valid, turns (role, text) and trained_texts, all unescaped."""
    def group(i: int) -> Column:
        return F.regexp_extract_all("formatted", F.lit(template.turn_pattern()), F.lit(i))
    return formatted.select(
        "conv_id", "order_valid", "formatted",
        F.zip_with(group(1), group(2), lambda r, t: F.struct(template.unescape_role(r).alias("role"), template.unescape(t).alias("text"))).alias("turns"),
        F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: template.unescape(s["text"])).alias("trained_texts"))


def chat_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format every conversation and report what its formatted text reads back as.

    ``turns_sha256`` covers role, line end, text, line end of each turn;
    ``loss_chars`` and ``loss_sha256`` the text that is trained on.
    """
    back = read_chats(format_chats(turns, template), template)
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join("trained_texts", "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
                       F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"), "order_valid")
