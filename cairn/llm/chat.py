"""Chat formatting: one training example for each assistant turn.

Every assistant turn becomes an example of its own.  All turns before it are
its context and only its own text is trainable.  The whole path is DataFrame
expressions.

Layout of a turn: ``<|im_start|>role``, a line end, the text, ``<|im_end|>``,
a line end.  Texts and roles may hold the same strings.  Inside them every
``<``, backslashes, ``|`` gets one more backslash, so that ``<|`` stands only
where the template wrote it, and ``unescape`` takes that backslash away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, LINE = "<|im_start|>", "<|im_end|>", "<|line|>"


def escape(text: Column) -> Column:
    """Text in which no control string can be read."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Inverse of :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _header(role: Column) -> Column:
    """Start of a turn; a line end inside a role is written as a marker."""
    return F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit(LINE)), F.lit("\n"))


def prefix_target_examples(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                           role: str = "role", text: str = "text") -> DataFrame:
    """Examples with columns conv_id, example, prompt, completion, ending, is_last.

    ``prompt`` ends with the header of the assistant turn, ``completion`` is
    its escaped text (the loss mask covers exactly this column) and ``ending``
    closes the turn.  Turns that follow the last assistant turn come as one
    more example without a completion, so that no turn is lost; ``is_last``
    marks the example that holds the whole conversation.

    Rows are ordered by turn, then role, then text; repeated rows are kept.
    A null role or text counts as empty, a null turn comes first, rows without
    a conversation id form one conversation.  An empty table gives no rows.
    Other columns are ignored.
    """
    filled = F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                      F.coalesce(F.col(text), F.lit("")).alias("text"))
    conversations = (turns.select(F.col(conversation).alias("conv_id"), filled.alias("said"))
                     .groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said")))
    written = F.transform("said", lambda t: F.concat(_header(t["role"]), escape(t["text"]), F.lit(f"{END}\n")))
    size = F.size("said")

    def is_target(i: Column) -> Column:
        """Assistant turns, and the place after the last turn if that is no assistant's."""
        return F.when(i < size, F.get("said", i)["role"] == "assistant").otherwise(
            F.get("said", size - 1)["role"] != "assistant")

    targets = F.filter(F.sequence(F.lit(0), size), is_target)
    placed = (conversations.select("conv_id", "said", written.alias("written"), targets.alias("targets"))
              .select("conv_id", "said", "written", F.array_max("targets").alias("last"),
                      F.posexplode("targets").alias("example", "at")))
    context = F.array_join(F.slice("written", F.lit(1), F.col("at")), "")
    replies = F.col("at") < size
    return placed.select(
        "conv_id", "example",
        F.when(replies, F.concat(context, _header(F.lit("assistant")))).otherwise(context).alias("prompt"),
        F.when(replies, escape(F.get("said", F.col("at"))["text"])).alias("completion"),
        F.when(replies, F.lit(f"{END}\n")).otherwise("").alias("ending"),
        (F.col("at") == F.col("last")).alias("is_last"))


def read_turns(formatted: Column) -> Column:
    """Array of (role, text) read back from a formatted conversation."""
    pieces = F.split(formatted, r"<\|im_start\|>")

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        body = F.substr(piece, F.length(role) + 2, F.length(piece) - F.length(role) - len(END) - 2)
        return F.struct(unescape(F.replace(role, F.lit(LINE), F.lit("\n"))).alias("role"),
                        unescape(body).alias("text"))

    return F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), turn)


def example_digests(examples: DataFrame) -> DataFrame:
    """Per conversation: counts and digests of what its examples hold.

    n_turns and turns_sha256 (role, line end, text, line end of each turn) are
    read from the example with the whole conversation, loss_chars and
    loss_sha256 from all completions in order; formatted_chars is the length
    of all examples together.
    """
    whole = F.concat("prompt", F.coalesce("completion", F.lit("")), "ending")
    told = read_turns(whole)
    said = F.array_join(F.transform(told, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    rows = examples.select(
        "conv_id", "example", F.length(whole).cast("long").alias("chars"),
        unescape(F.col("completion")).alias("loss"),
        F.when(F.col("is_last"), F.struct(F.size(told).cast("long").alias("n"), F.sha2(said, 256).alias("sha")))
        .alias("turns"))
    parts = F.sort_array(F.collect_list(F.when(F.col("loss").isNotNull(), F.struct("example", "loss"))))
    return (rows.groupBy("conv_id")
            .agg(F.max("turns").alias("turns"), parts.alias("parts"), F.sum("chars").alias("formatted_chars"))
            .withColumn("loss", F.array_join("parts.loss", ""))
            .select("conv_id", F.col("turns.n").alias("n_turns"), F.col("turns.sha").alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    "formatted_chars"))
