"""Conversations rebuilt from messages that quote each other.

Mail and forum replies carry what they answer as lines marked with ``>``, one
mark per level.  Quoted text at level n stood at level n - 1 in the message it
answers.  It is compared in pieces: all lines of one level together, these with
the next level, and single lines, each normalised (case, white space) and
hashed.  A parent holds every piece quoted from it, so the piece with the
fewest earlier holders tells most about the parent: a whole passage more than
its lines, and a line of one message more than a greeting or disclaimer of
thousands.  Of equally rare pieces those with most text decide.  Parents lead to
the first message of the conversation by repeated doubling.

Each piece names the latest of its earlier holders, so replies in a copied
thread stay in their copy when it was sent later.  Pieces are dealt by hash and
time, so that a greeting in a third of all messages fills many tasks; what
earlier tasks held is carried over as one row each.  Edge cases: null texts and
texts without quotes start conversations; a message is never its own ancestor,
as parents were sent earlier or, if no earlier message fits, at the same time
with a smaller id; messages without an id are left out; repeated ids count as
one message with the smallest of their texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vecrec.llm.storage import stored, tidied

_MARKS = r"^[\s>]*"


def quote_level(line: Column) -> Column:
    """How many quotation marks lead the line."""
    return F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), r"\s", ""))


def _pieces(messages: DataFrame) -> DataFrame:
    """Every piece of every message: its level, length and hash."""

    def line(text: Column) -> Column:
        plain = F.lower(F.trim(F.regexp_replace(F.regexp_replace(text, _MARKS, ""), r"\s+", " ")))
        return F.struct(quote_level(text).alias("level"), F.xxhash64(plain).alias("hash"), F.length(plain).alias("size"))

    def at(level: Column) -> Column:
        return F.filter("lines", lambda x: x["level"] == level)

    def together(level: Column, next_level: Column) -> Column:
        """All lines of one level, followed by those of another."""
        both = F.concat(at(level), at(next_level))
        size = F.aggregate(both, F.lit(0), lambda total, x: total + x["size"])
        hashes = F.xxhash64(F.size(at(level)), F.transform(both, lambda x: x["hash"]))
        return F.struct(level.alias("level"), hashes.alias("hash"), size.alias("size"))

    lines = messages.select("message_id", "sent_at", F.filter(F.transform(F.split("text", "\n"), line), lambda x: x["size"] > 0).alias("lines"))
    levels = lines.withColumn("levels", F.array_distinct("lines.level"))
    whole = F.transform("levels", lambda n: together(n, F.lit(-1)))
    paired = F.transform(F.filter("levels", lambda n: F.array_contains("levels", n + 1)), lambda n: together(n, n + 1))
    return levels.select("message_id", "sent_at", F.explode(F.array_distinct(F.concat("lines", whole, paired))).alias("piece")).select("message_id", "sent_at", "piece.*")


def _earlier_holders(pieces: DataFrame) -> DataFrame:
    """Every quoted piece with the number of earlier messages (``holders``) that hold it one level up, and the latest of them."""
    # A piece is held at its own level and asked for one level up.
    sides = F.when(F.col("level") > 0, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    rows = pieces.withColumn("asks", F.explode(sides)).withColumn("key", F.xxhash64("hash", F.col("level") - F.col("asks"))).drop("hash")
    dealt = stored(rows.repartitionByRange("key", "sent_at", F.desc("asks"), "message_id").withColumn("part", F.spark_partition_id()), "message-pieces")
    holder = F.when(F.col("asks") == 0, F.struct("sent_at", "message_id"))
    # Only the first and last key of a part can go on in another part.
    edges = dealt.groupBy("part").agg(F.array(F.min("key"), F.max("key")).alias("keys")).select(F.explode("keys").alias("key")).distinct()
    parts = dealt.join(F.broadcast(edges), "key").groupBy("key", "part").agg(F.count(holder).alias("held"), F.max(holder).alias("last"))
    before = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select("key", "part", F.sum("held").over(before).alias("carried"), F.max("last").over(before).alias("carried_last"))
    # Questions come before what is held at the same time, so only earlier messages answer.
    so_far = Window.partitionBy("part", "key").orderBy("sent_at", F.desc("asks"), "message_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = dealt.withColumn("held", F.count(holder).over(so_far)).withColumn("last", F.last(holder, ignorenulls=True).over(so_far))
    found = seen.where("asks = 1").join(F.broadcast(carried), ["key", "part"], "left")
    holders = F.col("held") + F.coalesce("carried", F.lit(0))
    found = stored(found.select("message_id", "sent_at", "key", "level", "size", holders.alias("holders"), F.coalesce("last", "carried_last").alias("holder")), "quoted-pieces")
    # Times may be coarse or missing: what no earlier message holds may stand in one of the same time with a smaller id.
    same = dealt.where("asks = 0").groupBy("key", F.col("sent_at").alias("time")).agg(F.count(F.lit(1)).alias("peers"), F.min(F.struct("sent_at", "message_id")).alias("peer"))
    open_ones = found.where("holder is null").drop("holders", "holder").withColumnRenamed("key", "asked")
    met = open_ones.join(same, (F.col("asked") == F.col("key")) & F.col("sent_at").eqNullSafe(F.col("time"))).where("peer.message_id < message_id")
    columns = ["message_id", "level", "size"]
    earlier = found.where("holder is not null").select(*columns, "holders", "holder", F.lit(1).alias("earlier"))
    return earlier.union(met.select(*columns, "peers", "peer", F.lit(0)))


def find_parents(messages: DataFrame) -> DataFrame:
    """``message_id`` and ``parent_id`` of every message that quotes an earlier one."""
    # Nearer levels speak first: a reply quotes its parent's own words at level 1.
    near = F.sum(F.when(F.col("level") == 1, F.col("size")).otherwise(0))
    votes = _earlier_holders(_pieces(messages)).groupBy("message_id", "holder", "holders", "earlier").agg(near.alias("near"), F.sum("size").alias("size"))
    best = F.max(F.struct("earlier", -F.col("holders"), "near", "size", "holder"))
    return votes.groupBy("message_id").agg(best.alias("best")).select("message_id", F.col("best.holder.message_id").alias("parent_id"))


def _ancestors(parents: DataFrame) -> DataFrame:
    """The first message above every reply and the number of steps to it."""
    up = stored(parents.select("message_id", F.col("parent_id").alias("root"), F.lit(1).alias("depth")), "message-roots")
    ended = up.where("false")
    while True:
        # Replies that have reached their first message only serve those still on their way.
        above = ended.union(up).select(F.col("message_id").alias("root"), F.col("root").alias("higher"), F.col("depth").alias("more"))
        step = stored(up.join(above, "root", "left"), "message-roots")
        ended = ended.union(step.where("higher is null").select("message_id", "root", "depth"))
        up = step.where("higher is not null").select("message_id", F.col("higher").alias("root"), (F.col("depth") + F.col("more")).alias("depth"))
        if up.isEmpty():
            return ended


def rebuild_conversations(messages: DataFrame) -> DataFrame:
    """Messages in reply order: ``conversation_id`` (its first message), ``depth``, ``message_id``, ``parent_id`` and the text without quotes.

    ``messages`` holds ``message_id``, ``sent_at`` and ``text``.
    """
    return _place(messages).orderBy("conversation_id", "depth", "sent_at", "message_id")


@tidied
def _place(messages: DataFrame) -> DataFrame:
    """Every message with its place in its conversation, in no order."""
    once = messages.where("message_id is not null").groupBy("message_id").agg(F.min(F.struct("sent_at", F.coalesce("text", F.lit("")).alias("text"))).alias("m")).select("message_id", "m.*")
    once = stored(once, "messages")
    parents = stored(find_parents(once), "message-parents")
    own = F.array_join(F.filter(F.split("text", "\n"), lambda line: quote_level(line) == 0), "\n")
    placed = once.join(parents, "message_id", "left").join(_ancestors(parents), "message_id", "left")
    return placed.select(
        F.coalesce("root", "message_id").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"), "sent_at", "message_id", "parent_id", F.trim(own).alias("text")
    )
