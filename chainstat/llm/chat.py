"""Chat formatting: turns become marked text with a loss flag for each segment, from a declarative template.

A finite-state machine over the roles checks the order of turns. Control strings
inside texts are escaped, so the output can be read back exactly. Everything is
Spark SQL.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written, which roles may follow each other and whose text is learned."""

    open: str = "### "
    after_role: str = ": "
    close: str = "</turn>"
    titles: dict[str, str] = field(default_factory=lambda: {"system": "System", "user": "User", "assistant": "Assistant"})
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    final: tuple[str, ...] = ("assistant",)

    @property
    def escapes(self) -> list[tuple[str, str]]:
        """Control strings and their codes. The backslash comes first: afterwards each one starts a code."""
        return [("\\", "\\e"), (self.open.strip(), "\\o"), (self.close, "\\c"), (self.after_role, "\\r")]


def _escaped(text: Column, template: ChatTemplate) -> Column:
    for control, code in template.escapes:
        text = F.replace(text, F.lit(control), F.lit(code))
    return text


def _unescaped(text: Column, template: ChatTemplate) -> Column:
    for control, code in reversed(template.escapes):
        text = F.replace(text, F.lit(code), F.lit(control))
    return text


def _title(role: Column, template: ChatTemplate) -> Column:
    """Known roles by title, others as '=' and the escaped role, null as '?'."""
    title = F.when(role.isNull(), F.lit("?"))
    for name, shown in template.titles.items():
        title = title.when(role == name, F.lit(shown))
    return title.otherwise(F.concat(F.lit("="), _escaped(role, template)))


def _role(title: Column, template: ChatTemplate) -> Column:
    role = F.when(title == "?", F.lit(None).cast("string"))
    for name, shown in template.titles.items():
        role = role.when(title == shown, F.lit(name))
    return role.otherwise(_unescaped(F.substring(title, 2, 2**31 - 1), template))


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate(), id_column: str = "conv_id",
                 turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row for each conversation: conv_id, segments (text, loss), formatted (all segments joined) and valid.

    Turns go by number; equal numbers by role, then text; null numbers come first. Repeated rows
    are turns of their own. A null text is empty. Rows with a null id form one conversation.
    valid says whether the roles follow the template's order; invalid conversations are formatted too.
    """
    turn = F.struct(F.col(turn_column).alias("turn"), F.col(role_column).alias("role"),
                    F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    chats = turns.groupBy(F.col(id_column).alias("conv_id")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    allowed = F.array(*(F.lit(f"{before} {after}") for before, roles in template.follows.items() for after in roles))
    state = F.aggregate(
        "turns", F.lit("start"),
        lambda state, t: F.when(F.array_contains(allowed, F.concat_ws(" ", state, t["role"])), t["role"]).otherwise(F.lit("rejected")))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        F.struct(F.concat(F.lit(template.open), _title(t["role"], template), F.lit(template.after_role)).alias("text"), F.lit(False).alias("loss")),
        F.struct(_escaped(t["text"], template).alias("text"), F.coalesce(t["role"].isin(*template.learned), F.lit(False)).alias("loss")),
        F.struct(F.lit(template.close).alias("text"), F.lit(False).alias("loss")))))
    return (chats.select("conv_id", segments.alias("segments"), state.isin(*template.final).alias("valid"))
            .select("conv_id", "segments", F.array_join(F.col("segments.text"), "").alias("formatted"), "valid"))


def read_chats(chats: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """The formatted chats with their turns (role, text) and their learned text, read back from the output."""
    parts = F.split("formatted", r"\Q" + template.close + r"\E", -1)
    start = len(template.open)

    def turn(part: Column) -> Column:
        cut = F.instr(part, template.after_role)
        return F.struct(_role(F.substr(part, F.lit(start + 1), cut - F.lit(start + 1)), template).alias("role"),
                        _unescaped(F.substr(part, cut + F.lit(len(template.after_role))), template).alias("text"))

    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: _unescaped(s["text"], template))
    return chats.withColumns({"turns": F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn),
                              "learned_text": F.array_join(learned, "")})


def chat_digest(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format conversations, read them back and describe what was read, one row for each."""
    read = read_chats(format_chats(turns, template), template)
    lines = F.transform("turns", lambda t: F.concat(F.coalesce(t["role"], F.lit("")), F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned_text").cast("long").alias("loss_chars"), F.sha2("learned_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid")
