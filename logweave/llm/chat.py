"""Format conversations as training examples, one per assistant reply, with DataFrame functions alone.

Each example holds every turn up to a reply; only that reply is trainable. A turn reads
`<s>[INST]role[/INST]text</s>`. Where a role or text itself holds one of these four marks, a
backslash is put after the mark's first character, and one more if there are some already, so
that reading back restores every text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE_START, ROLE_END, TURN_END = "<s>[INST]", "[/INST]", "</s>"
TRAINED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*/?(?:s>|INST\]))", r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*/?(?:s>|INST\]))", "$1$2")


def reply_examples(conversations: DataFrame) -> DataFrame:
    """conv_id, turns (in the example), formatted, loss_start (from 1) and loss_length (code points).

    `conversations` has conv_id, turn, role and text. Turns follow their number, ties their role and
    text; null roles and texts count as empty. Turns after the last reply are kept in an
    example of their own, in which nothing is trainable. Rows without conv_id are one conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    marked = turns.select(
        "conv_id",
        F.transform("turns", lambda t: F.struct(
            F.concat(F.lit(ROLE_START), escaped(t["role"]), F.lit(ROLE_END)).alias("head"),
            escaped(t["text"]).alias("text"), (t["role"] == TRAINED_ROLE).alias("trained"))).alias("marked"))
    last = F.filter(F.transform("marked", lambda t, i: F.struct((i + 1).alias("turns"), t["trained"].alias("trained"))),
                    lambda t: t["trained"] | (t["turns"] == F.size("marked")))
    examples = marked.select("conv_id", "marked", F.inline(last))
    context = F.concat(
        F.array_join(F.transform(F.slice("marked", 1, F.col("turns") - 1), lambda t: F.concat(t["head"], t["text"], F.lit(TURN_END))), ""),
        F.element_at("marked", F.col("turns"))["head"])
    examples = examples.select("conv_id", "turns", "trained", context.alias("context"), F.element_at("marked", F.col("turns"))["text"].alias("reply"))
    return examples.select("conv_id", "turns", F.concat("context", "reply", F.lit(TURN_END)).alias("formatted"),
                           (F.length("context") + 1).alias("loss_start"),
                           F.when(F.col("trained"), F.length("reply")).otherwise(0).alias("loss_length"))


def read_back(examples: DataFrame) -> DataFrame:
    """conv_id, turns (role and text, in order), replies (trainable texts, in order) and formatted_chars."""
    reply = unescaped(F.substring("formatted", F.col("loss_start"), F.col("loss_length")))
    whole = examples.withColumn("reply", F.struct("turns", reply.alias("text"))).groupBy("conv_id").agg(
        F.max_by("formatted", "turns").alias("formatted"), F.array_sort(F.collect_list("reply")).alias("replies"),
        F.sum(F.length("formatted")).alias("formatted_chars"))
    pieces = F.split("formatted", TURN_END)
    turns = F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda p: F.struct(
        unescaped(F.substring_index(F.substring(p, F.lit(len(ROLE_START) + 1), F.length(p)), ROLE_END, 1)).alias("role"),
        unescaped(F.substring_index(p, ROLE_END, -1)).alias("text")))
    return whole.select("conv_id", turns.alias("turns"), F.transform("replies", lambda r: r["text"]).alias("replies"), "formatted_chars")


def format_digest(conversations: DataFrame) -> DataFrame:
    """Per conversation, figures and digests of what its examples give when read back."""
    back = read_back(reply_examples(conversations))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join("replies", "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
                       F.length(trained).cast("long").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"),
                       F.col("formatted_chars").cast("long"))
