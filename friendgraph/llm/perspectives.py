"""Render a dialogue once from the perspective of each of its participants.

In a participant's rendering its own turns are the assistant's, all others are those of
named users, and only its own turns are to be learnt. So a talk between many gives
training text for each voice in it.

    <|system|>        instructions, the same for every perspective
    <|user name=N|>   a turn of another participant N
    <|assistant|>     a turn of the participant itself
    <|end|>           the end of a turn
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INSTRUCTIONS = "system"
UNNAMED = "unknown"
TURNS_BEFORE = 64
END = "<|end|>\n"


def rotate(turns: DataFrame, dialogue: str = "conv_id", turn: str = "turn", speaker: str = "role", text: str = "text",
           turns_per_part: int | None = None, turns_before: int = TURNS_BEFORE) -> DataFrame:
    """One row for each participant of each dialogue: dialogue, part, participant, rendered, learnt, n_turns.

    `learnt` lists the spans (start, end; characters from 0, end excluded) of the participant's own turns with
    their end marks. Turns are ordered by number, then speaker and text. A dialogue is rendered whole, as part 0, however
    long it is. With `turns_per_part`, for models that read only so much, those with more turn numbers are rendered in parts
    of so many. Every part is rendered for all who speak anywhere in the dialogue. It opens with the instructions given
    until then and the turns of the last `turns_before` numbers, which are there to be answered: they are not learnt
    again and n_turns leaves them out.
    Turns delivered twice are rendered once; a null number counts as the first; a null text is empty; turns
    without a speaker are those of a user named unknown, who gets no perspective, and neither do instructions. Turns
    without a dialogue's key form one dialogue. An empty table gives an empty result.
    """
    clean = turns.select(
        F.col(dialogue).alias("dialogue"), F.coalesce(F.col(turn).cast("long"), F.lit(0)).alias("number"),
        F.col(speaker).alias("speaker"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    whole = clean.groupBy(F.col("dialogue").alias("of")).agg(
        F.collect_set(F.when(F.col("speaker") != INSTRUCTIONS, F.col("speaker"))).alias("voices"),
        F.collect_set(F.struct("number", "speaker", "text") if turns_per_part is None else
                      F.when(F.col("speaker") == INSTRUCTIONS, F.struct("number", "speaker", "text"))).alias("turns"))
    if turns_per_part is None:
        begin = F.lit(-1 << 63)
        each = whole.select(F.col("of").alias("dialogue"), F.lit(0).cast("long").alias("part"), F.sort_array("turns").alias("turns"),
                            F.explode("voices").alias("participant"))
    else:
        first, last = (F.floor((F.col("number") + ahead) / turns_per_part) for ahead in (0, turns_before))
        begin = F.col("part") * turns_per_part
        parts = (clean.withColumn("part", F.explode(F.sequence(first, last))).groupBy("dialogue", "part")
                 .agg(F.collect_set(F.struct("number", "speaker", "text")).alias("turns"))
                 .where(F.exists("turns", lambda t: t["number"] >= begin)))
        whole = whole.withColumnRenamed("turns", "instructions")
        given = F.filter("instructions", lambda t: t["number"] < begin)
        each = (parts.join(whole, F.col("dialogue").eqNullSafe(F.col("of")))
                .withColumn("turns", F.sort_array(F.array_union("turns", given)))
                .select("dialogue", "part", "turns", F.explode("voices").alias("participant")))

    def head(speaker):
        return (F.when(speaker == F.col("participant"), "<|assistant|>\n").when(speaker == INSTRUCTIONS, "<|system|>\n")
                .otherwise(F.concat(F.lit("<|user name="), F.coalesce(speaker, F.lit(UNNAMED)), F.lit("|>\n"))))

    pieces = F.transform("turns", lambda t: F.struct(
        head(t["speaker"]).alias("head"), F.concat(t["text"], F.lit(END)).alias("body"),
        ((t["number"] >= begin) & F.coalesce(t["speaker"] == F.col("participant"), F.lit(False))).alias("own")))
    spans = F.aggregate(
        "pieces", F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start: int, end: int>>)").alias("spans")),
        lambda seen, p: F.struct(
            (seen["at"] + F.char_length(p["head"]) + F.char_length(p["body"])).alias("at"),
            F.when(p["own"], F.array_append(seen["spans"], F.struct(
                (seen["at"] + F.char_length(p["head"])).alias("start"),
                (seen["at"] + F.char_length(p["head"]) + F.char_length(p["body"])).alias("end"))))
            .otherwise(seen["spans"]).alias("spans")),
        lambda seen: seen["spans"])
    rendered = F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "")
    return each.withColumn("pieces", pieces).select(
        F.col("dialogue").alias(dialogue), "part", "participant", rendered.alias("rendered"), spans.alias("learnt"),
        F.size(F.filter("turns", lambda t: t["number"] >= begin)).alias("n_turns"))


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations from the perspective of each of their participants."""
    return rotate(spark.read.parquet(f"{data_dir}/conversations.parquet"))
