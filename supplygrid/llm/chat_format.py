"""Chat transcripts for training, rebuilt from a log of message events.

The log has one row an event: ``conv_id``, ``seq`` (order within the conversation), ``turn``
(place of the message), ``kind``, ``role`` and ``text``.  A ``delta`` appends text to a
message, an ``edit`` replaces all that the message said before, and a ``regenerate`` does the
same and also takes back every later turn written before it.  What is left is
rendered with turn marks, and with the spans that a model should learn to write.

Only DataFrame functions are used: windows find what was taken back, aggregates join what is
left.  A conversation ends as one row, so its text has to fit into one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, ROLE_END, TURN_END = "<turn ", ">", "</turn>\n"
_ESCAPES = (("\\", "\\s"), ("<", "\\l"), (">", "\\g"))  # the backslash is escaped first and restored last


def escape(text: Column) -> Column:
    """Text without the characters that turn marks are made of; ``unescape`` restores it."""
    for plain, written in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    for plain, written in reversed(_ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def final_messages(events: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text) that the events leave: one row a message.

    Null text counts as empty.  A message has the role that its last event names, if any.
    Events of equal ``seq`` apply in the order of kind, role and text.  A message whose events
    are all taken back is gone.
    """
    reset = F.when(F.col("kind").isin("edit", "regenerate"), F.col("seq"))
    earlier = Window.partitionBy("conv_id").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    taken_back = F.greatest(F.max(reset).over(Window.partitionBy("conv_id", "turn")),
                            F.max(F.when(F.col("kind") == "regenerate", F.col("seq"))).over(earlier))
    events = events.withColumn("_from", taken_back).where("_from is null or seq >= _from")
    parts = F.array_sort(F.collect_list(F.struct("seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))))
    roles = F.filter("parts.role", lambda r: r.isNotNull())
    return (events.groupBy("conv_id", "turn").agg(parts.alias("parts"))
            .select("conv_id", "turn", F.get(roles, F.size(roles) - 1).alias("role"),
                    F.array_join("parts.text", "").alias("text")))


def render(messages: DataFrame, learn: str = "assistant") -> DataFrame:
    """(conv_id, formatted, loss_spans): one transcript a conversation, messages by turn.

    ``loss_spans`` holds start and end, in characters of ``formatted``, of what messages of the
    role ``learn`` say.  A missing role is written as an empty one.
    """
    head = F.concat(F.lit(TURN), escape(F.coalesce("role", F.lit(""))), F.lit(ROLE_END))
    before = (Window.partitionBy("conv_id").orderBy("turn")
              .rowsBetween(Window.unboundedPreceding, -1))
    written = (messages.withColumn("_head", head).withColumn("_body", escape(F.col("text")))
               .withColumn("_all", F.concat("_head", "_body", F.lit(TURN_END)))
               .withColumn("_start", F.coalesce(F.sum(F.char_length("_all")).over(before), F.lit(0))
                           + F.char_length("_head"))
               .withColumn("_span", F.when(F.col("role") == learn, F.struct(
                   F.col("_start").cast("int").alias("start"),
                   (F.col("_start") + F.char_length("_body")).cast("int").alias("end")))))
    return (written.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("turn", "_all"))).alias("_turns"),
        F.array_sort(F.collect_list("_span")).alias("loss_spans"))
        .select("conv_id", F.array_join("_turns._all", "").alias("formatted"), "loss_spans"))


def format_events(events: DataFrame) -> DataFrame:
    """Rendered transcript of every conversation in an event log."""
    return render(final_messages(events))


def read_turns(formatted: Column) -> Column:
    """Array of (role, text) read back from a rendered transcript."""
    turns = F.split(formatted, TURN_END)
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda t: F.struct(
        unescape(F.substring_index(F.substr(t, F.lit(len(TURN) + 1)), ROLE_END, 1)).alias("role"),
        unescape(F.substring_index(t, ROLE_END, -1)).alias("text")))
