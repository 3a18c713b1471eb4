"""Chat logs folded into final messages and rendered for training.

A conversation is an event log. Streamed deltas append to a message, an edit
replaces what it said so far, and a regeneration starts it anew. The log is cut
by conversation, sorted by sequence number and folded; then each conversation is
rendered with its turns marked, control strings inside texts escaped, and the
spans that training takes its loss from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Stands for a line break inside a role.
BREAK = "<|br|>"


def escape(text: Column) -> Column:
    r"""Put one more backslash into every ``<|``, ``<\|`` and so on, so that no ``<|`` is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of an event log: ``conv_id``, ``turn``, ``role``, ``text``.

    ``events`` has ``conv_id``, ``seq``, ``turn`` (the message an event belongs
    to), ``kind`` (``delta``, ``edit`` or ``regenerate``), ``role`` and ``text``.
    A message is the joined texts from its last edit or regeneration on, in the
    order of ``seq``; ties go by text. Its role is that of its last event with
    one. NULL kinds count as deltas, NULL texts as empty.
    """
    message = Window.partitionBy("conv_id", "turn")
    anew = F.max(F.when(F.col("kind").isin("edit", "regenerate"), F.col("seq"))).over(message)
    role = F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).over(message)
    live = events.withColumn("anew", anew).withColumn("role", role).where(F.col("anew").isNull() | (F.col("seq") >= F.col("anew")))
    one = F.struct("seq", F.coalesce("text", F.lit("")).alias("text"))
    return live.groupBy("conv_id", "turn").agg(
        F.first("role").alias("role"),
        F.array_join(F.sort_array(F.collect_list(one))["text"], "").alias("text"),
    )


def render(messages: DataFrame) -> DataFrame:
    """One row for each conversation: ``conv_id``, ``n_turns``, ``formatted`` and ``loss_spans``.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. A turn reads ``<|im_start|>role``, a line break, the escaped
    text and ``<|im_end|>``. ``loss_spans`` has the start (from 0) and length, in
    characters of ``formatted``, of every assistant text. Turns go by ``turn``,
    ties by role and text; repeated rows stay. NULL roles and texts count as
    empty, and rows without a ``conv_id`` form one conversation.

    A conversation becomes one row, so its turns meet in one task; the rendered
    text is what has to fit there.
    """
    role = F.regexp_replace(escape(F.coalesce("role", F.lit(""))), "\n", BREAK)
    head = F.concat(F.lit(START), role, F.lit("\n"))
    said = escape(F.coalesce("text", F.lit("")))
    whole = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    turns = (
        messages.select("conv_id", "turn", "role", "text")
        .select("*", F.concat(head, said, F.lit(END + "\n")).alias("shown"), F.length(head).alias("skip"), F.length(said).alias("length"))
        .withColumn("n", F.row_number().over(whole))
        .withColumn("start", F.sum(F.length("shown")).over(whole.rowsBetween(Window.unboundedPreceding, 0)) - F.length("shown") + F.col("skip"))
    )
    span = F.when(F.col("role") == "assistant", F.struct("start", F.col("length").cast("long").alias("length")))
    return turns.groupBy("conv_id").agg(
        F.count("*").alias("n_turns"),
        F.array_join(F.sort_array(F.collect_list(F.struct("n", "shown")))["shown"], "").alias("formatted"),
        F.sort_array(F.collect_list(span)).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a rendered conversation, as an array of structs ``role`` and ``text``."""
    parts = F.split(formatted, "<\\|im_end\\|>\n")

    def turn(part: Column) -> Column:
        line = F.instr(part, "\n")
        role = F.regexp_replace(F.substr(part, F.lit(len(START) + 1), line - len(START) - 1), "<\\|br\\|>", "\n")
        return F.struct(unescape(role).alias("role"), unescape(F.substr(part, line + 1)).alias("text"))

    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss spans, unescaped, in order, with nothing between."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
