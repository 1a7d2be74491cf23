"""Chat formatting by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are
the context, and only its text is trained on. A user turn reads
``[INST]user\\n...[/INST]`` and an assistant turn ``<s>assistant\\n...</s>``;
control strings inside texts get a backslash after their first character,
which reading takes out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"
# A control string, with any number of backslashes already behind its first character.
_CONTROL = r"(/?INST\]|/?s>)"
_TURN = r"(?s)(?:\[INST\]|<s>)(.*?)(?:\[/INST\]|</s>)"


def escape(text: Column) -> Column:
    """Make control strings inside a text ordinary text, reversibly."""
    return F.regexp_replace(text, r"([\[<])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"([\[<])\\(\\*)" + _CONTROL, "$1$2$3")


def _turn(role: Column, text: Column) -> Column:
    name = escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))
    reply = role == ASSISTANT
    return F.concat(F.when(reply, "<s>").otherwise("[INST]"), name, F.lit("\n"), escape(text),
                    F.when(reply, "</s>").otherwise("[/INST]"))


def format_chats(conversations: DataFrame) -> DataFrame:
    """Expand conversations (``conv_id``, ``turn``, ``role``, ``text``) into training examples.

    Returns ``conv_id``, ``target`` (position of the last turn, from 0),
    ``formatted``, and ``loss_start`` and ``loss_end``: the code points of
    ``formatted``, from 0 and without the end, that are trained on. A
    conversation that doesn't end with an assistant turn has one more example
    of all its turns with nothing to train on, so that no turn is lost.

    Turns go by ``turn``, a null one first, then by role and text; repeated
    rows are turns of their own. A null role or text is empty. Rows without
    ``conv_id`` are left out.
    """
    rows = conversations.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text")).alias("row"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    whole = whole.select(
        "conv_id", F.transform("rows", lambda r: _turn(r.role, r.text)).alias("turns"),
        F.explode(F.filter(F.transform("rows", lambda r, i: F.when(
            (r.role == ASSISTANT) | (i == F.size("rows") - 1), F.struct(
                i.alias("target"), (r.role == ASSISTANT).alias("trained")))), lambda x: x.isNotNull())).alias("at"))
    last = F.element_at("turns", F.col("at.target") + 1)
    context = F.array_join(F.slice("turns", F.lit(1), F.col("at.target")), "")
    out = whole.select("conv_id", F.col("at.target").cast("long").alias("target"), "at.trained",
                       F.concat(context, last).alias("formatted"))
    end = F.length("formatted").cast("long") - F.when(F.col("trained"), len("</s>")).otherwise(0)
    # The trained text starts behind the last turn's role line.
    start = F.when(F.col("trained"), F.length(F.substring_index("formatted", f"<s>{ASSISTANT}\n", -1)) - len("</s>"))
    return out.select("conv_id", "target", "formatted", (end - F.coalesce(start, F.lit(0))).alias("loss_start"),
                      end.alias("loss_end"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted example, as an array of (``role``, ``text``)."""
    def turn(x: Column) -> Column:
        role = unescape(F.substring_index(x, "\n", 1))
        role = F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))
        return F.struct(role.alias("role"), unescape(F.regexp_replace(x, r"^[^\n]*\n", "")).alias("text"))

    return F.transform(F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(1)), turn)


def read_chats(examples: DataFrame) -> DataFrame:
    """Read conversations back from their examples and digest them.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line feed,
    text, line feed per turn), ``loss_chars`` and ``loss_sha256`` (of all
    trained text in order) and ``formatted_chars`` over all examples.
    """
    trained = unescape(F.substring(F.col("formatted"), F.col("loss_start").cast("int") + 1,
                                   (F.col("loss_end") - F.col("loss_start")).cast("int")))
    whole = examples.groupBy("conv_id").agg(
        F.max_by("formatted", "target").alias("formatted"), F.sum(F.length("formatted")).alias("formatted_chars"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("target", trained.alias("text")))),
                                 lambda x: x.text), "").alias("trained"))
    turns = whole.withColumn("turns", read_turns(F.col("formatted")))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return turns.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                        F.sha2(spoken, 256).alias("turns_sha256"), F.length("trained").cast("long").alias("loss_chars"),
                        F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars")
