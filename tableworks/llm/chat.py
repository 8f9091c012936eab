"""Conversations as training text, by a declarative template.

A finite-state machine over the roles tells whether the turns come in an allowed order. The
text is emitted as segments, each with a flag that says whether the model is trained on it.
Control strings inside a turn's text are escaped so that none can open or close a turn, and
reading a segment back gives the text exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written, which roles are trained on, and which may follow which."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained: tuple[str, ...] = ("assistant",)
    #: State to the roles allowed next; a turn's role is the state after it.
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant",),
    })
    ends: tuple[str, ...] = ("assistant",)


    def openings(self) -> list[tuple[str, str]]:
        """The first two characters of what begins and ends a turn. Where a text has them, a backslash goes
        between the two; where it has backslashes there already, one more is added."""
        strings = [text.strip() for text in (self.before_role, self.after_text)]
        if any(len(text) == 1 or text.startswith("\\") for text in strings):
            raise ValueError("control strings need two characters and can't begin with a backslash")
        return sorted({(text[0], text[1]) for text in strings if text})


def escape(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The text with no control string of the template in it."""
    for first, second in template.openings():
        text = F.regexp_replace(text, rf"(\Q{first}\E)(\\*)(?=\Q{second}\E)", r"$1\\$2")
    return text


def unescape(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The text that was escaped."""
    for first, second in template.openings():
        text = F.regexp_replace(text, rf"(\Q{first}\E)\\(\\*)(?=\Q{second}\E)", r"$1$2")
    return text


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate(), id_column: str = "conv_id",
                         turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """``conv_id``, ``valid``, ``segments`` (text, part and loss) and ``formatted`` of every conversation.

    Turns are ordered by number, then role, then text, nulls first; repeated rows stay. Null
    roles and texts count as empty. A conversation whose roles break the template's order is
    formatted like any other and has ``valid`` false. One conversation is one row of the
    result, so its turns meet in one task.
    """
    role = F.coalesce(F.col(role_column).cast("string"), F.lit(""))
    rows = turns.groupBy(F.col(id_column).alias("conv_id")).agg(F.array_sort(F.collect_list(F.struct(
        F.col(turn_column).alias("turn"), role.alias("role"), F.coalesce(F.col(text_column), F.lit("")).alias("text")))).alias("turns"))

    allowed = F.array(*(F.lit(f"{state}\n{role}") for state, roles in template.follows.items() for role in roles))
    state = F.aggregate("turns", F.lit("start"), lambda state, turn: F.when(
        F.array_contains(allowed, F.concat(state, F.lit("\n"), turn["role"])), turn["role"]).otherwise("broken"))

    def segment(text: Column, part: str, loss: Column) -> Column:
        return F.struct(text.alias("text"), F.lit(part).alias("part"), loss.alias("loss"))

    def written(turn: Column) -> Column:
        no = F.lit(False)
        return F.array(
            segment(F.lit(template.before_role), "control", no), segment(escape(turn["role"], template), "role", no),
            segment(F.lit(template.after_role), "control", no),
            segment(escape(turn["text"], template), "text", turn["role"].isin(*template.trained)),
            segment(F.lit(template.after_text), "control", no))

    segments = F.flatten(F.transform("turns", written))
    return rows.select("conv_id", state.isin(*template.ends).alias("valid"), segments.alias("segments")).withColumn(
        "formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def conversation_digests(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """What formatted conversations hold, read back from their segments: number and digest
    of the turns, and length and digest of the text that the model is trained on."""
    said = F.transform(F.filter("segments", lambda s: s["part"] != "control"), lambda s: F.concat(unescape(s["text"], template), F.lit("\n")))
    trained = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"], template)), "")
    return formatted.select(
        "conv_id", F.size(F.filter("segments", lambda s: s["part"] == "text")).cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid")
