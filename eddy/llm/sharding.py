"""Balanced label propagation: shards that keep linked documents together.

Documents start in the shards that their ids hash to.  In every round each
document looks at the shards of its neighbours and asks to move to the one
that holds most of them.  Requests are granted under quotas: between two
shards as many documents move as come back, plus a share of the room that the
target has left.  At the end the documents are laid out in the order of their shards and
cut into equal ranges, so row counts differ by one at most and only groups at
the seams are cut.

Links are given as groups (documents that share a key): a group's shards are
counted, so its size does not matter.  In :func:`balanced_shards` a row belongs
to one group, which moves as a whole; in :func:`linked_shards` it may belong to
many that overlap, and moves by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eddy.llm.stored import stored

ROUNDS = 3
ROOM = 2.5  # a shard may hold this many times its even share while groups gather
TIGHT = 1.05  # the same where rows move one by one
RANGE_ROWS = 5000


def _requests(placed: DataFrame, shards: int, total: int) -> DataFrame:
    """Each row's wish: the shard with most of its group, the same one for the whole group on ties.

    A group that is too large for one shard is dealt over as many neighbouring
    shards as it fills; ``dealt`` then is a number of the row's own, else 0.
    """
    counts = placed.groupBy("link", "shard").agg(F.count("*").alias("n"))
    best = counts.groupBy("link").agg(
        F.max(F.struct("n", F.xxhash64("link", "shard").alias("tie"), "shard")).alias("best"),
        F.ceil(F.sum("n") * shards / total).alias("span"))
    asked = placed.join(best.select("link", "best.shard", "span").toDF("link", "main", "span"), "link")
    # the neighbouring shards of a large group must be the same in every round
    fixed = F.pmod(F.xxhash64("link"), F.lit(shards)).cast("int")
    asked = asked.withColumn("main", F.when(F.col("span") > 1, fixed).otherwise(F.col("main")))
    dealt = F.when(F.col("span") > 1, F.abs(F.hash("row_id", F.lit("dealt")))).otherwise(0)
    return asked.withColumn("dealt", dealt).withColumn(
        "wish", ((F.col("main") + F.col("dealt") % F.col("span")) % shards).cast("int"))


def _quotas(asked: DataFrame, shards: int, capacity: float) -> DataFrame:
    """The ``share`` of requests that is granted from each ``shard`` to each ``wish``: shards x shards rows.

    As many rows may move as come back, and some more while the target holds less than ``capacity``.
    """
    flows = asked.groupBy("shard", "wish").agg(F.count("*").alias("n"))
    back = flows.select(F.col("wish").alias("shard"), F.col("shard").alias("wish"), F.col("n").alias("returning"))
    sizes = flows.groupBy(F.col("shard").alias("wish")).agg(F.sum("n").alias("size"))
    flows = flows.join(back, ["shard", "wish"], "left").join(sizes, "wish", "left")
    room = F.greatest(F.lit(0), (capacity - F.coalesce("size", F.lit(0))) / shards)
    return flows.select("shard", "wish", ((F.coalesce("returning", F.lit(0)) + room) / F.col("n")).alias("share"))


def balanced_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Spread rows over ``shards`` so that rows with an equal ``link`` stay together.

    ``docs`` needs ``row_id`` and ``link`` (not NULL; a value of its own for a
    row without neighbours).  Returns both with ``shard`` (from 0) and ``slot``
    (the row's place in its shard, without gaps from 0).  Row counts of any two
    shards differ by one at most.
    """
    start = F.pmod(F.xxhash64("row_id"), F.lit(shards)).cast("int")
    placed = stored(docs.select("row_id", "link").withColumn("shard", start), "sharding")
    total = placed.count()
    for turn in range(ROUNDS):
        asked = _requests(placed, shards, total)
        quotas = _quotas(asked, shards, ROOM * total / shards)
        # a group that fits a shard moves as a whole or not at all
        draw = F.pmod(F.xxhash64("link", "dealt", F.lit(turn)), F.lit(1 << 20)) / (1 << 20)
        moved = asked.join(F.broadcast(quotas), ["shard", "wish"])
        placed = stored(moved.select(
            "row_id", "link", F.when(draw < F.col("share"), F.col("wish")).otherwise(F.col("shard")).alias("shard")),
            "sharding")
    return _even_ranges(placed, shards, total)


def linked_shards(rows: DataFrame, links: DataFrame, shards: int = 16, rounds: int = 6) -> DataFrame:
    """Spread rows over ``shards`` so that few links are cut, where a row may have many links.

    ``rows`` needs ``row_id`` (not NULL), ``links`` a ``row_id`` and a ``link``
    for every membership: rows with an equal ``link`` are neighbours, and a
    plain edge is a link of two rows.  Every link has one vote, dealt over the
    shards by where its rows are.  NULL links, repeated memberships and those
    of unknown rows count for nothing.  Returns a row for every row of
    ``rows``: ``row_id``, ``shard`` and ``slot``, as :func:`balanced_shards`
    does, with row counts that differ by one at most.
    """
    links = stored(links.select("row_id", "link").where("link IS NOT NULL").distinct(), "sharding")
    # rows begin beside the neighbours of their first link, those without links anywhere
    first = links.groupBy("row_id").agg(F.xxhash64(F.min("link")).alias("link"))
    placed = rows.select("row_id").join(first, "row_id", "left").withColumn("link", F.coalesce("link", F.xxhash64("row_id")))
    placed = stored(placed.withColumn("shard", F.pmod(F.xxhash64("link"), F.lit(shards)).cast("int")), "sharding")
    total = placed.count()
    for turn in range(rounds):
        spread = links.join(placed, "row_id").groupBy(links["link"]).agg(
            F.array(*[F.count_if(F.col("shard") == k) / F.count("*") for k in range(shards)]).alias("part"))
        votes = links.join(spread, "link").groupBy("row_id").agg(
            F.array(*[F.round(F.sum(F.col("part")[k]), 6) for k in range(shards)]).alias("votes"))
        most = F.array_max("votes")
        better = most > F.col("votes")[F.col("shard")]
        wish = F.when(better, F.array_position("votes", most).cast("int") - 1).otherwise(F.col("shard"))
        asked = stored(placed.join(votes, "row_id", "left").select("row_id", "link", "shard", wish.alias("wish")), "sharding")
        draw = F.pmod(F.xxhash64("row_id", F.lit(turn)), F.lit(1 << 20)) / (1 << 20)
        moved = asked.join(F.broadcast(_quotas(asked, shards, TIGHT * total / shards)), ["shard", "wish"])
        placed = stored(moved.select(
            "row_id", "link", F.when(draw < F.col("share"), F.col("wish")).otherwise(F.col("shard")).alias("shard")),
            "sharding")
    return _even_ranges(placed, shards, total).drop("link")


def _even_ranges(placed: DataFrame, shards: int, total: int) -> DataFrame:
    """Number all rows in shard order and cut the numbers into equal ranges."""
    parts = total // (shards * RANGE_ROWS) + 1
    placed = placed.withColumn("part", F.pmod(F.xxhash64("link"), F.lit(parts)))
    # groups stay side by side; a part that a large group fills is dealt over cells by row
    counts = placed.groupBy("shard", "part").agg((F.floor(F.count("*") / (2 * RANGE_ROWS)) + 1).alias("cells"))
    placed = stored(placed.join(counts, ["shard", "part"]).withColumn(
        "cell", F.pmod(F.xxhash64("row_id", F.lit(1)), F.col("cells"))).drop("cells"), "sharding")
    cells = placed.groupBy("shard", "part", "cell").agg(F.count("*").alias("n"))
    own = Window.partitionBy("shard").orderBy("part", "cell")
    cells = cells.withColumn("before", F.sum("n").over(own) - F.col("n"))
    sizes = placed.groupBy("shard").agg(F.count("*").alias("size"))  # one row a shard
    sizes = sizes.withColumn("first", F.sum("size").over(Window.orderBy("shard")) - F.col("size"))
    cells = cells.join(F.broadcast(sizes.select("shard", "first")), "shard").drop("n")
    inside = F.row_number().over(Window.partitionBy("shard", "part", "cell").orderBy("link", "row_id")) - 1
    ranked = placed.withColumn("inside", inside).join(cells, ["shard", "part", "cell"])
    ranked = ranked.withColumn("place", F.col("first") + F.col("before") + F.col("inside"))
    shard = F.expr(f"(place * {shards} + {shards - 1}) div {max(total, 1)}")
    first = F.expr(f"(shard * {total}) div {shards}")
    return ranked.withColumn("shard", shard).select(
        "row_id", "link", F.col("shard").cast("int").alias("shard"), (F.col("place") - first).alias("slot"))


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Deal documents over shards of equal row counts, copies of a text together.

    ``docs`` needs ``doc_id`` and ``text``.  Returns a row for every row of
    ``docs``: ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1; NULL has
    none), ``text_crc32``, ``law`` (``rows``: counts differ by one at most),
    ``shard``, ``slot`` and ``grown_shard`` (NULL: another number of shards
    means a new layout).  Rows that repeat ``doc_id`` and text are dealt like
    any others.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select("doc_id", F.octet_length(text).cast("long").alias("bytes"), F.crc32(text).alias("crc"),
                       F.xxhash64(text).alias("link"))
    keys = F.struct("doc_id", (F.col("bytes") + 1).alias("size"), F.col("crc").alias("text_crc32"))
    dealt = balanced_shards(rows.select(keys.alias("row_id"), "link"), shards)
    return dealt.select("row_id.*", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
