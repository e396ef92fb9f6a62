"""Chat training texts from dialogues, told from every participant's side.

For each participant the dialogue is rendered with that speaker as the assistant
and all others as named users; the spans to learn are the assistant's own words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import load_table

#: Turn numbers rendered together by default; only longer dialogues continue in further parts, so that no row outgrows its task.
PART_TURNS = 4096
SYSTEM = "system"


def _rendered(turns: Column, speaker: Column) -> Column:
    """Messages as structs of the header, the content, and whether to learn it."""

    def message(t: Column) -> Column:
        own = t["speaker"].eqNullSafe(speaker)
        role = F.when(own, "assistant").when(t["speaker"] == SYSTEM, SYSTEM).otherwise(F.concat(F.lit("user name="), F.coalesce(t["speaker"], F.lit("unknown"))))
        return F.struct(F.concat(F.lit("<|"), role, F.lit("|>\n")).alias("header"), F.coalesce(t["text"], F.lit("")).alias("content"), own.alias("learn"))

    return F.transform(turns, message)


def rotate_perspectives(turns: DataFrame, dialogue: str = "conv_id", turn: str = "turn", speaker: str = "role", text: str = "text",
                        part_turns: int = PART_TURNS) -> DataFrame:
    """One row per dialogue part and participant: ``perspective``, ``text``, and ``learn`` (start and length in characters).

    Turns are ordered by number, then speaker and text; repeated rows count once.
    Turns without a number open the dialogue's first part.  The system's turns keep
    their role, and it is no participant; turns without a speaker are a user named
    unknown, without a text they are empty.  Every part has a row for everyone who
    speaks anywhere in the dialogue.  A turn without a dialogue is one of its own.
    """
    said = F.struct(F.col(turn).alias("turn"), F.col(speaker).cast("string").alias("speaker"), F.col(text).alias("text"))
    lone = F.when(F.col(dialogue).isNull(), F.xxhash64(turn, speaker, text))
    turns = turns.select(F.col(dialogue), F.floor(F.col(turn) / part_turns).cast("long").alias("part"), lone.alias("_lone"), said.alias("_turn"),
                         F.when(F.col(speaker) != SYSTEM, F.col(speaker).cast("string")).alias("_speaker"))
    numbered = turns.where("part is not null")
    parts = numbered.where(F.col(dialogue).isNotNull()).select(dialogue, "part").distinct()
    extent = parts.groupBy(dialogue).agg(F.min("part").alias("_first"), F.count("*").alias("_parts"))
    opening = turns.where("part is null").join(extent, dialogue, "left").withColumn("part", F.coalesce("_first", F.lit(0))).select(turns.columns)
    # only dialogues of several parts can have someone who is silent in one
    speakers = turns.where("_speaker is not null").select(dialogue, "_speaker").distinct().join(extent.where("_parts > 1"), dialogue)
    listeners = parts.join(speakers, dialogue).select(dialogue, "part", "_speaker")
    gathered = numbered.unionByName(opening).unionByName(listeners, allowMissingColumns=True).groupBy(dialogue, "part", "_lone").agg(
        F.sort_array(F.collect_set("_turn")).alias("_turns"), F.array_sort(F.collect_set("_speaker")).alias("_speakers"))
    told = gathered.select(dialogue, "part", "_turns", F.explode("_speakers").alias("perspective"))
    told = told.withColumn("_said", _rendered(F.col("_turns"), F.col("perspective")))
    end = "<|end|>\n"
    spans = F.aggregate(
        "_said", F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, length: int>>").alias("spans")),
        lambda seen, m: F.struct(
            (seen["at"] + F.length(m["header"]) + F.length(m["content"]) + len(end)).alias("at"),
            F.when(m["learn"], F.concat(seen["spans"], F.array(F.struct((seen["at"] + F.length(m["header"])).alias("start"), F.length(m["content"]).alias("length")))))
            .otherwise(seen["spans"]).alias("spans")),
        lambda seen: seen["spans"])
    whole = F.array_join(F.transform("_said", lambda m: F.concat(m["header"], m["content"], F.lit(end))), "")
    return told.select(dialogue, "part", "perspective", whole.alias("text"), spans.alias("learn"))


def conversation_perspectives_job(spark: SparkSession, source: str) -> DataFrame:
    """Every conversation as each of its participants would continue it."""
    return rotate_perspectives(load_table(spark, source, "conversations"))
