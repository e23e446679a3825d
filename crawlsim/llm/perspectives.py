"""Chat formatting from every participant's point of view.

A dialogue of several speakers gives one training example per speaker: that
speaker's turns are rendered as the assistant's, all others as turns of named
users, and only the assistant's words are marked for training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsim.operators.sequence import exclusive_running_sum

TURN_START, TURN_END = "<|turn|>", "<|end|>"
#: These speakers give instructions and take no part; they are never rotated.
INSTRUCTORS = ("system",)
#: Turn numbers per rendered part, and the most turns that one holds. A longer
#: dialogue continues in further parts, so that none has to fit into one task's memory.
PART_TURNS = 512
#: Up to so many stretches of crowded conversations are sent to every task.
BROADCAST_STRETCHES = 200_000


def _render(turns: Column, speaker: Column) -> Column:
    """The text of a part and the code-point spans of the assistant's words."""
    def header(t: Column) -> Column:
        role = (F.when(t["speaker"] == speaker, F.lit("assistant"))
                .when(t["speaker"].isin(*INSTRUCTORS), t["speaker"])
                .otherwise(F.concat(F.lit("user name="), t["speaker"])))
        return F.concat(F.lit(TURN_START), role, F.lit("\n"))

    segments = F.transform(turns, lambda t: F.struct(
        header(t).alias("head"), F.concat(t["text"], F.lit(TURN_END + "\n")).alias("body"),
        (F.length(t["text"]) + len(TURN_END)).alias("trained"), (t["speaker"] == speaker).alias("own")))
    span = "array<struct<start:int,stop:int>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(span).alias("mask"))

    def add(acc, s):
        first = acc["at"] + F.length(s["head"])
        own = F.array(F.struct(first.alias("start"), (first + s["trained"]).alias("stop")))
        return F.struct((first + F.length(s["body"])).alias("at"),
                        F.when(s["own"], F.concat(acc["mask"], own)).otherwise(acc["mask"]).alias("mask"))

    return F.transform(F.array(segments), lambda a: F.struct(
        F.array_join(F.transform(a, lambda s: F.concat(s["head"], s["body"])), "").alias("text"),
        F.aggregate(a, start, add, lambda acc: acc["mask"]).alias("mask")))[0]


def _with_parts(rows: DataFrame) -> DataFrame:
    """Adds ``part``. Each ``PART_TURNS`` turn numbers are one stretch and one
    part. Where null or repeated numbers crowd more turns into a stretch, it is
    cut by position into several parts, and later parts move up."""
    rows = rows.withColumn("stretch", F.floor(F.coalesce("turn", F.lit(0)) / PART_TURNS))
    # Never null, and different for a null and an empty id.
    key = F.coalesce(F.concat(F.lit(":"), F.col("conversation").cast("string")), F.lit(""))
    sizes = rows.groupBy(key.alias("key"), "stretch").agg(F.count("*").alias("n"))
    crowded = sizes.where(F.col("n") > PART_TURNS).select("key").distinct()
    if crowded.isEmpty():
        return rows.withColumnRenamed("stretch", "part")
    more = sizes.join(crowded, "key", "left_semi").withColumn("more", F.floor((F.col("n") - 1) / PART_TURNS))
    moved = exclusive_running_sum(more, "key", "stretch", "more", "moved").select(
        "key", "stretch", "moved", (F.col("more") > 0).alias("cut")).persist()
    if moved.count() <= BROADCAST_STRETCHES:
        moved = F.broadcast(moved)
    placed = rows.withColumn("key", key).join(moved, ["key", "stretch"], "left").withColumn(
        "part", F.col("stretch") + F.coalesce("moved", F.lit(0)))
    # Sorted over all tasks; the copy number lets exact repeats go to different ones.
    # Kept, because the running sum reads the positions twice.
    ordered = (placed.where("cut").withColumn("copy", F.monotonically_increasing_id())
               .orderBy("key", "stretch", "turn", "speaker", "text", "copy")
               .withColumn("place", F.monotonically_increasing_id()).withColumn("one", F.lit(1))
               .withColumn("group", F.concat_ws(":", F.col("stretch").cast("string"), "key")).persist())
    cut = exclusive_running_sum(ordered, "group", "place", "one", "before").withColumn(
        "part", F.col("part") + F.floor(F.col("before") / PART_TURNS))
    columns = ["conversation", "turn", "speaker", "text", "part"]
    return placed.where(~F.coalesce("cut", F.lit(False))).select(*columns).unionAll(cut.select(*columns))


def rotate_perspectives(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn",
                        speaker_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation, participant and part: ``conversation, speaker,
    part, n_turns, text, mask``.

    ``mask`` holds the spans of ``text`` to train on: the speaker's words with
    the end mark that follows them. Turns are ordered by number; turns with
    the same number by speaker and text, and exact repeats are all kept. A null
    text is an empty turn, a null speaker is named ``unknown``, a null turn
    number comes first, and turns without a conversation id share one
    conversation. No part has more than ``PART_TURNS`` turns. A speaker gets every part, also those in which they are
    silent (with an empty mask). The markers never occur in a rendered text by
    accident: a ``<|`` in a turn or name is written as ``< |``.
    """
    def safe(c: Column) -> Column:
        return F.replace(c, F.lit("<|"), F.lit("< |"))

    rows = turns.select(
        F.col(conversation_col).alias("conversation"), F.col(turn_col).cast("bigint").alias("turn"),
        F.translate(safe(F.coalesce(F.col(speaker_col).cast("string"), F.lit("unknown"))), "\n", " ").alias("speaker"),
        safe(F.coalesce(F.col(text_col).cast("string"), F.lit(""))).alias("text")
    )
    parts = _with_parts(rows).groupBy("conversation", "part").agg(
        F.sort_array(F.collect_list(F.struct("turn", "speaker", "text"))).alias("turns"))
    speakers = (rows.where(~F.col("speaker").isin(*INSTRUCTORS))
                .select(F.col("conversation").alias("c"), "speaker").distinct())
    return (parts.join(speakers, F.col("conversation").eqNullSafe(F.col("c"))).drop("c")
            .withColumn("r", _render(F.col("turns"), F.col("speaker")))
            .select("conversation", "speaker", "part", F.size("turns").alias("n_turns"), "r.text", "r.mask"))
