"""Balanced shards of documents by label propagation.

Every document starts in a shard of its own hash.  Documents that are linked (here: have
equal texts) then move, round by round, to the shard that most of their neighbours are in
at that time.  A shard takes in as many as it has room for or as leave it in the same
round, so sizes stay even while fewer links are cut.  Documents without links give way, and
fill the shards up in the end, so that their sizes are at most one row apart.

The few groups that need a large part of a shard are placed first, from their numbers of
rows, and one that no shard can hold fills a shard before it opens the next.  Their rows
are dealt out by number, so they never meet in one task.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyledger.llm.work import written

# Rows that are numbered together in one window group, about.
NUMBERED_TOGETHER = 10_000


def numbered(df: DataFrame, within: str, bucket: Column, order: list[str], output: str) -> DataFrame:
    """Number the rows of each value of ``within`` from 0, without gaps.

    Rows are numbered within each ``bucket``, and each bucket starts where the one before
    it ends, so no group of rows has to meet in one task.
    """
    df = df.withColumn("__bucket", bucket)
    before = Window.partitionBy(within).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        df.groupBy(within, "__bucket")
        .agg(F.count("*").alias("__n"))
        .select(within, "__bucket", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    )
    inside = Window.partitionBy(within, "__bucket").orderBy(*order)
    return (
        df.withColumn("__number", F.row_number().over(inside) - 1)
        .join(starts, [within, "__bucket"])
        .withColumn(output, F.col("__start") + F.col("__number"))
        .drop("__bucket", "__start", "__number")
    )


def _by_unit(rows: int) -> Column:
    """Buckets for ``numbered`` that keep each unit's rows in sequence; a unit of many rows has buckets of its own."""
    many = F.col("n") > NUMBERED_TOGETHER
    part = F.pmod(F.xxhash64("row"), F.floor(F.col("n") / NUMBERED_TOGETHER) + 1)
    return F.struct(
        F.pmod(F.xxhash64("unit"), F.lit(rows // NUMBERED_TOGETHER + 1)).alias("bucket"),
        F.coalesce(F.when(many, F.col("unit")), F.lit(0)).alias("unit"),
        F.coalesce(F.when(many, part), F.lit(0)).alias("part"),
    )


def _spread(groups: list[list[int]], room: list[int]) -> list[list[int]]:
    """How many rows of each large group every shard takes.

    ``groups`` has the rows of each group in each shard.  In each round the rows of a group
    that have not settled move to the shard with most of the group among those with room
    for them all.  Where there is none, they fill the one with most room, and the others go
    on to the next round.  ``room`` is reduced by what is taken.
    """
    taken = [[0] * len(room) for _ in groups]
    for g in sorted(range(len(groups)), key=lambda g: -sum(groups[g])):
        left = sum(groups[g])
        while left:
            wide = [s for s, r in enumerate(room) if r >= left]
            shard = max(wide, key=lambda s: groups[g][s]) if wide else max(range(len(room)), key=lambda s: room[s])
            moved = min(left, room[shard])
            taken[g][shard] += moved
            room[shard] -= moved
            left -= moved
    return taken


def _shares(flow: list[list[int]], room: list[int]) -> list[float]:
    """Which share of those that want to enter each shard may do so.

    ``flow[s][t]`` rows want to go from shard s to t.  Shard t takes as many as it has room
    for, and as many more as leave it in turn.
    """
    shards = range(len(room))
    shares = [1.0] * len(room)
    for _ in range(50):
        leaving = [sum(flow[s][t] * shares[t] for t in shards) for s in shards]
        wanted = [sum(flow[s][t] for s in shards) for t in shards]
        shares = [min(1.0, max(0.0, room[t] + leaving[t]) / max(1, wanted[t])) for t in shards]
    return shares


def _by_room(draw: Column, room: list[int]) -> Column:
    """A shard for each hash, so that every shard gets documents in proportion to its room."""
    ends = list(itertools.accumulate(room))
    at = F.pmod(draw, F.lit(max(1, ends[-1])))
    return F.size(F.filter(F.array(*map(F.lit, ends)), lambda end: end <= at))


def _flow(moves: DataFrame, shards: int) -> list[list[int]]:
    """Rows that go from each shard to each other one."""
    flow = [[0] * shards for _ in range(shards)]
    for r in moves.where("shard <> wish").groupBy("shard", "wish").agg(F.sum("n").alias("n")).collect():
        flow[r.shard][r.wish] = r.n
    return flow


def propagate(pieces: DataFrame, room: list[int], turn: int) -> tuple[DataFrame, int]:
    """One round: linked documents move towards the shard that most of their neighbours are in now.

    ``pieces`` are the documents of a ``unit`` that began in the same shard (``start``) and so
    move together: ``(unit, start, shard, n)``, with the ``shard`` they are in and their number.
    Returns them with their new shard and ``parts``, the number of shards that the unit was
    in before, and how many documents moved.  ``room`` is brought up to date.

    Where two shards have equally many neighbours, a hash that changes with ``turn`` decides,
    so that about as many leave a full shard as enter it.  In every other round, units that are
    still cut gather in a shard that has room, all their documents together.  So no round cuts
    more links than the one before.
    """
    near = pieces.groupBy("unit", "shard").agg(F.sum("n").alias("votes"))
    most = F.struct("votes", F.xxhash64("unit", "shard", F.lit(turn)))
    wishes = near.groupBy("unit").agg(F.max_by("shard", most).alias("wish"), F.count("*").alias("parts"))
    if turn % 2:
        roomy = _by_room(F.xxhash64("unit", F.lit(turn)), [max(0, r) + 1 for r in room])
        wishes = wishes.withColumn("wish", F.when(F.col("parts") > 1, roomy).otherwise(F.col("wish")))
    asked = written(pieces.join(wishes, "unit"), "shard-wishes")
    shares = F.array(*map(F.lit, _shares(_flow(asked, len(room)), room)))
    together = ["unit"] if turn % 2 else ["unit", "start"]
    draw = F.pmod(F.xxhash64(*together, F.lit(-1 - turn)), F.lit(1 << 20)) / (1 << 20)
    asked = asked.withColumn("wish", F.when(draw < F.get(shares, "wish"), F.col("wish")).otherwise(F.col("shard")))
    flow = _flow(asked, len(room))
    for s, row in enumerate(flow):
        for t, n in enumerate(row):
            room[s] += n
            room[t] -= n
    return asked.select("unit", "start", F.col("wish").alias("shard"), "n", "parts"), sum(map(sum, flow))


def _propagated(pieces: DataFrame, room: list[int], linked: int) -> DataFrame:
    """The shard of each piece, ``(unit, start, shard)``.

    Ends when two rounds in a row move less than a ten-thousandth of the ``linked`` documents.
    """
    settled, moved = None, linked
    for turn in itertools.count():
        before = moved
        pieces, moved = propagate(pieces, room, turn)
        last = 10_000 * max(before, moved) <= linked
        done = (pieces if last else pieces.where("parts = 1")).select("unit", "start", "shard")
        settled = done if settled is None else settled.union(done)
        if last:
            return settled
        pieces = pieces.where("parts > 1").drop("parts")


def balanced_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put documents into ``shards`` shards whose row counts differ by one at most.

    Returns one row per row of ``docs``: the id, ``size`` (UTF-8 bytes of the text and 1),
    ``text_crc32``, ``law`` (``rows``: what is balanced), ``shard`` and ``slot`` (the row's
    number in its shard, from 0 without gaps), and ``grown_shard``, null under this law.

    Equal texts stay together as far as the balance allows: a text with more rows than a
    shard has room for takes as few shards as it can.  A null text counts as an
    empty one.  Repeated rows and null ids are rows like any other.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("link"),
        F.monotonically_increasing_id().alias("row"),
    )
    rows = written(rows, "shard-rows")
    total = rows.count()
    quota = [total // shards + (s < total % shards) for s in range(shards)]

    draw = F.xxhash64("id", "size", "text_crc32")
    votes = F.array(*(F.count_if(F.pmod(draw, F.lit(shards)) == s) for s in range(shards)))
    groups = rows.groupBy("link").agg(F.count("*").alias("n"), votes.alias("votes")).where("n > 1")
    groups = written(groups, "shard-groups")
    # At most eight groups for each shard are as large as this.
    large = F.col("n") > total // (8 * shards)
    first = groups.where(large).orderBy("link").collect()
    room = list(quota)
    taken = _spread([r.votes for r in first], room)

    # Rows of large group k have the place -1 - k until they are numbered, and those without links -1.
    k = F.array_position(F.array(*(F.lit(r.link) for r in first)).cast("array<long>"), F.col("link")).cast("int")
    rows = rows.withColumn("k", k).withColumn("unit", F.when(F.col("k") > 0, F.xxhash64("link", "row")).otherwise(F.col("link")))
    # The others begin where the large groups left room, in proportion to it.
    rows = rows.withColumn("start", _by_room(draw, room))
    linked = rows.join(groups.where(~large).select(F.col("link").alias("unit"), "n"), "unit", "left").drop("link")
    linked = written(linked, "shard-linked")
    pieces = linked.where("n is not null").groupBy("unit", "start").agg(F.count("*").alias("n"))
    limits = F.array(*map(F.lit, room))
    begun = {r.start: r.n for r in pieces.groupBy("start").agg(F.sum("n").alias("n")).collect()}
    room = [r - begun.get(s, 0) for s, r in enumerate(room)]
    shard_of = _propagated(pieces.withColumn("shard", F.col("start")), room, sum(begun.values()))

    place = F.when(F.col("k") > 0, -1 - F.col("k")).otherwise(F.coalesce("shard", F.lit(-1))).cast("int")
    placed = linked.join(shard_of, ["unit", "start"], "left").withColumn("place", place).drop("shard", "start")
    order = ["unit", "row"]
    placed = numbered(placed, "place", _by_unit(total), order, "number")
    ends = F.array(*(F.array(*map(F.lit, itertools.accumulate(own))) for own in taken)).cast("array<array<long>>")
    dealt = F.size(F.filter(F.get(ends, F.col("k") - 1), lambda end: end <= F.col("number")))
    # Whoever is in a shard beyond its room joins those without links in filling what is left.
    stays = (F.col("place") >= 0) & (F.col("number") < F.get(limits, F.greatest("place", F.lit(0))))
    shard = F.when(F.col("k") > 0, dealt).when(stays, F.col("place")).otherwise(-1)
    placed = written(placed.withColumn("shard", shard.cast("int")).drop("number", "place", "k"), "shard-placed")

    held = {r.shard: r.n for r in placed.groupBy("shard").agg(F.count("*").alias("n")).collect()}
    filled = numbered(placed, "shard", _by_unit(total), order, "number")
    place, end = F.lit(shards - 1), 0
    bounds = []
    for s in range(shards - 1):
        end += quota[s] - held.get(s, 0)
        bounds.append((end, s))
    for end, s in reversed(bounds):
        place = F.when(F.col("number") < end, s).otherwise(place)
    filled = filled.withColumn("shard", F.when(F.col("shard") < 0, place).otherwise(F.col("shard")).cast("int")).drop("number")
    filled = written(filled, "shard-filled")
    by_row = F.pmod(F.xxhash64("row"), F.lit(total // NUMBERED_TOGETHER + 1))
    return numbered(filled, "shard", by_row, ["id", "row"], "slot").select(
        F.col("id").alias(id_col),
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
