"""Chat formatting with a proven round trip.

Conversations are rendered with control strings around every turn.  A
deterministic parser reads each rendered turn back; where the parsed turn
differs from the source, because its text holds control strings itself, the
turn is escaped and rendered again.  The parser undoes one level of escaping,
so the second rendering is always identical.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridesnap.llm.shared import bound


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings of a chat format.

    A turn is ``start role middle text end``.  ``reserved`` lists further
    strings that a tokenizer may take for control tokens.  A control string
    has no backslash, and none begins inside another.
    """

    start: str = "<|im_start|>"
    middle: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def _words(self) -> list[str]:
        return sorted({self.start, self.middle, self.end, *self.reserved})

    @property
    def controls(self) -> str:
        """Pattern that matches every control string."""
        return "|".join(re.escape(w) for w in self._words())

    def _parts(self) -> tuple[str, str]:
        """Patterns of the first character and of the rest of a control string."""
        first = "|".join(sorted({re.escape(w[0]) for w in self._words()}))
        return f"({first})", f"({'|'.join(re.escape(w[1:]) for w in self._words())})"

    def escape(self, text: Column) -> Column:
        """Put a backslash after the first character of every control string.

        Control strings that already have backslashes there get one more, so
        ``unescape`` gives back any text.
        """
        first, rest = self._parts()
        return F.regexp_replace(text, rf"{first}(\\*){rest}", r"$1\\$2$3")

    def unescape(self, text: Column) -> Column:
        """Take one backslash away again."""
        first, rest = self._parts()
        return F.regexp_replace(text, rf"{first}\\(\\*){rest}", "$1$2$3")

    def render(self, role: Column, text: Column) -> Column:
        """One turn between its control strings."""
        return F.concat(F.lit(self.start), role, F.lit(self.middle), text, F.lit(self.end))


def parse_chat(rendered: Column, template: ChatTemplate) -> Column:
    """The turns (role, text) of a rendered conversation; null if it is not well formed."""
    def turns(pieces: Column) -> Column:
        roles = F.filter(pieces, lambda _, i: i % 3 == 1)
        texts = F.filter(pieces, lambda _, i: i % 3 == 2)
        return F.when(F.size(pieces) % 3 == 1, F.zip_with(roles, texts, lambda r, t: F.struct(
            template.unescape(r).alias("role"), template.unescape(t).alias("text"))))

    return bound(F.split(rendered, template.controls, -1), turns)


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate(),
                 learn_from: str = "assistant") -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text).

    Columns: conv_id, formatted, loss_spans (array of start and length in
    code points of the rendered texts of role ``learn_from``, in order).
    Turns follow ``turn``, then role and text; null turns come first.  Null
    roles and texts count as empty, repeated rows are turns of their own, and
    rows without a conv_id form one conversation.  A conversation is one
    string, so its length bounds the memory of its task.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    plain = template.render(F.col("role"), F.col("text"))
    source = F.array(F.struct("role", "text"))
    clean = parse_chat(plain, template).eqNullSafe(source)
    rendered = rows.select(
        "conv_id", "turn", "role", "text",
        F.when(clean, F.struct(F.col("role").alias("r"), F.col("text").alias("t")))
        .otherwise(F.struct(template.escape(F.col("role")).alias("r"),
                            template.escape(F.col("text")).alias("t"))).alias("safe"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    turn = template.render(F.col("safe.r"), F.col("safe.t"))
    placed = (rendered.withColumn("rendered", turn)
              .withColumn("no", F.row_number().over(order))
              .withColumn("end", F.sum(F.char_length("rendered").cast("long")).over(
                  order.rowsBetween(Window.unboundedPreceding, 0))))
    length = F.char_length("safe.t")
    span = F.struct((F.col("end") - len(template.end) - length).alias("start"),
                    length.alias("length"))
    return (placed.groupBy("conv_id")
            .agg(F.sort_array(F.collect_list(F.struct("no", "rendered"))).alias("turns"),
                 F.sort_array(F.collect_list(F.when(F.col("role") == learn_from, span)))
                 .alias("loss_spans"))
            .select("conv_id", F.array_join("turns.rendered", "").alias("formatted"),
                    "loss_spans"))


def chat_digests(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """What can be read back from formatted conversations, as lengths and SHA-256 digests.

    ``turns_sha256`` covers role and text of every turn, each followed by a
    line feed; ``loss_sha256`` covers the unescaped text under the loss mask.
    """
    turns = parse_chat(F.col("formatted"), template)
    learnt = bound(F.col("formatted"), lambda whole: F.transform("loss_spans", lambda s: (
        template.unescape(F.substring(whole, (s["start"] + 1).cast("int"), s["length"])))))
    read = formatted.select("conv_id", turns.alias("turns"), F.array_join(learnt, "").alias("loss"),
                            F.char_length("formatted").cast("long").alias("formatted_chars"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
