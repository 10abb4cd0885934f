"""Render logged conversations as training text, each of them once.

Chat logs often hold a snapshot after every turn, so one conversation is logged
many times, each longer than the one before.  A rolling hash over the turns
gives every conversation a hash for each of its beginnings.  One whose full hash
is a beginning of another is dropped; of equal ones the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolytics.session import scratch_path

OPENING, CLOSING = "<|{role}|>\n", "<|end|>\n"


def _hash(seed: int, *columns: str) -> Column:
    """A hash in which null differs from every value."""
    return F.xxhash64(F.lit(seed), *(x for c in columns for x in (F.col(c).isNull(), F.col(c))))


def longest_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns`` and ``n_copies`` (equal conversations) of those
    that no other conversation continues.

    Turns are ordered by number, role and text, a null first; equal turns count
    as often as they occur.  Turns without a conversation id are left out.  Only
    hashes of the texts are shuffled, and their table is stored, as it is read
    twice.
    """
    spark = turns.sparkSession
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text_hash", "text_hash2")
    rolling = [F.bit_xor(_hash(n, "at", "role", "text_hash", "text_hash2")).over(order.rowsBetween(Window.unboundedPreceding, 0)) for n in (3, 4)]
    path = scratch_path(spark, "turn-hashes")
    (
        turns.filter("conv_id IS NOT NULL")
        .select("conv_id", "turn", "role", _hash(1, "text").alias("text_hash"), _hash(2, "text").alias("text_hash2"))
        .withColumn("at", F.row_number().over(order))
        .select("conv_id", F.col("at").alias("n_turns"), *(x.alias(f"hash{i}") for i, x in enumerate(rolling)), F.lead("at").over(order).isNull().alias("whole"))
        .write.parquet(path)
    )
    beginnings = spark.read.parquet(path)
    key = ["n_turns", "hash0", "hash1"]
    whole = beginnings.filter("whole").groupBy(*key).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    return whole.join(beginnings.filter("NOT whole").select(*key).distinct(), key, "left_anti").select("conv_id", "n_turns", "n_copies")


def render_chats(turns: DataFrame, opening: str = OPENING, closing: str = CLOSING) -> DataFrame:
    """``conv_id``, ``n_turns``, ``n_copies`` and the rendered ``text`` of each
    conversation that stays.

    Every turn is put between ``opening``, in which ``{role}`` stands for its
    role, and ``closing``.  A null role is ``unknown``, a null text is empty.
    """
    before, _, after = opening.partition("{role}")
    piece = F.concat(F.lit(before), F.coalesce("role", F.lit("unknown")), F.lit(after), F.coalesce("text", F.lit("")), F.lit(closing))
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text_hash", "text_hash2", "piece")))
    return (
        turns.select("conv_id", "turn", "role", _hash(1, "text").alias("text_hash"), _hash(2, "text").alias("text_hash2"), piece.alias("piece"))
        .join(longest_conversations(turns), "conv_id")
        .groupBy("conv_id", "n_turns", "n_copies")
        .agg(F.array_join(F.transform(ordered, lambda t: t["piece"]), "").alias("text"))
    )


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conversations of the log, each once and as long as it got."""
    return render_chats(spark.read.parquet(f"{data_dir}/conversations.parquet"))
