"""Strongly connected components: groups of vertices that reach each other along directed links.

The largest component mostly lies around the best connected vertex. What a few
steps find of it is gathered into that vertex at the start, which leaves few links.
Then two steps take turns until no link is left.

* **Shortening.** A vertex without a way on lies on no cycle and goes. One with a
  single way on is bridged: the links that enter it lead to its successor
  instead. Links never grow in number, and long chains and cycles shrink by a
  constant share each time. The direction of all links is turned around after
  each pass, so vertices with a single way in are bridged as well.
* **Colouring.** The best connected vertex that reaches a vertex gives it its
  colour. Those that reach the giver of their own colour are its component.
  Links between colours lie on no cycle and go.

Bridged vertices are placed at the end, the last bridged first. All tables are
stored after each step, so a lost executor repeats one step at most. Links are
stored by one end and stay in place where they meet the values of that end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigon.session import dealt, stored, stored_by

#: Fewer vertices to bridge than this are left to the colouring, which walks along them.
FEW = 32
#: Steps from the best connected vertex, in either direction, for what is gathered into it.
GATHER_STEPS = 8


def _connected(links: DataFrame) -> DataFrame:
    """``(id, rank)`` for every vertex on a link; the best connected have the smallest rank."""
    ends = links.select(F.explode(F.array(F.struct(F.col("src").alias("id"), F.lit(1).alias("o")), F.struct(F.col("dst").alias("id"), F.lit(0).alias("o")))).alias("e"))
    ways = ends.groupBy("e.id").agg(F.sum("e.o").alias("n_out"), F.sum(1 - F.col("e.o")).alias("n_in"))
    return ways.select("id", (-F.least("n_out", "n_in")).alias("rank"))


def _near(start: DataFrame, links: DataFrame, by: str, to: str) -> DataFrame:
    """``(id)``: ``start`` and what it reaches in a few steps over links that are stored ``by`` one end."""
    found = stored_by(start.select("id", F.lit(True).alias("new")), "near", "id")
    for _ in range(GATHER_STEPS):
        last = found.where("new").select(F.col("id").alias(by))
        if last.isEmpty():
            break
        more = links.join(last, by).select(F.col(to).alias("id")).distinct().join(found.select("id"), "id", "left_anti")
        found = stored_by(found.select("id", F.lit(False).alias("new")).unionByName(more.withColumn("new", F.lit(True))), "near", "id")
    return found.select("id")


def _gathered(links: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The links after gathering; the best connected vertex ``(id)``; and the vertices ``(id)`` it now stands for."""
    best = stored(_connected(links).orderBy("rank", "id").limit(1).select("id"), "best_connected")
    back = stored_by(links, "links_back", "dst")
    # A vertex that the best one reaches, and that reaches it, is in its component.
    members = stored_by(_near(best, links, "src", "dst").join(_near(best, back, "dst", "src"), "id"), "gathered", "id")
    heir = F.lit(best.first()["id"])

    def renamed(rows: DataFrame, end: str) -> DataFrame:
        inside = members.select(F.col("id").alias(end), F.lit(True).alias("inside"))
        return rows.join(inside, end, "left").withColumn(end, F.when(F.col("inside"), heir).otherwise(F.col(end))).select("src", "dst")

    left = renamed(dealt(renamed(back, "dst"), "src").distinct(), "src").where("src != dst").distinct()
    return stored_by(left, "links", "src"), best, members


def _ways_on(links: DataFrame, turn: int) -> DataFrame:
    """``(id, heir)`` for every vertex with a way on; ``heir`` is set where it is to be bridged.

    A vertex may be bridged if it has one way on and its successor stays. Of
    neighbours that could both go, a coin decides.
    """
    ways = stored_by(links.groupBy("src").agg(F.count(F.lit(1)).alias("n"), F.min("dst").alias("next")), "ways_on", "src")
    single = ways.where("n = 1").select(F.col("src").alias("id"), "next")
    ahead = single.select(F.col("id").alias("next"), F.lit(True).alias("next_is_single"))
    coin = F.xxhash64("id", F.lit(turn)) % 2 == 0
    drawn = single.join(ahead, "next", "left").where(F.col("next_is_single").isNull() | coin).select("id", "next")
    bridged = drawn.join(drawn.select(F.col("id").alias("next")), "next", "left_anti").select("id", F.col("next").alias("heir"))
    return stored_by(ways.select(F.col("src").alias("id")).join(bridged, "id", "left"), "bridges", "id")


def _shortened(links: DataFrame, turn: int) -> tuple[DataFrame, DataFrame, int]:
    """The links after one pass, turned around; the links ``(src, id, heir)`` into bridged vertices; how many went."""
    ways = _ways_on(links, turn)
    bridged = ways.where("heir is not null")
    kept = links.join(bridged.select(F.col("id").alias("src")), "src", "left_anti")
    onward = kept.join(ways.withColumnRenamed("id", "dst"), "dst")
    into = stored(onward.where("heir is not null").select("src", F.col("dst").alias("id"), "heir"), "bridged_links")
    turned = onward.select(F.coalesce("heir", "dst").alias("src"), F.col("src").alias("dst"))
    left = stored_by(dealt(turned.where("src != dst"), "src").distinct(), "links", "src")
    sinks = links.select(F.col("dst").alias("id")).distinct().join(ways, "id", "left_anti").count()
    return left, into, bridged.count() + sinks


def _coloured(links: DataFrame) -> DataFrame:
    """``(id, colour)``: the best connected vertex that reaches each vertex, as ``(rank, id)``."""
    colours = stored_by(_connected(links).select("id", F.struct("rank", "id").alias("colour"), F.lit(True).alias("new")), "colours", "id")
    while not (told := colours.where("new")).isEmpty():
        heard = told.join(links, told["id"] == links["src"]).groupBy("dst").agg(F.min("colour").alias("heard"))
        better = F.coalesce(F.col("heard") < F.col("colour"), F.lit(False))
        colours = stored_by(
            colours.join(heard, colours["id"] == heard["dst"], "left").select("id", F.when(better, F.col("heard")).otherwise(F.col("colour")).alias("colour"), better.alias("new")),
            "colours",
            "id",
        )
    return colours.select("id", F.col("colour.id").alias("colour"))


def _components_by_colour(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The components of all givers of a colour, as ``(id, component)``, and the links that remain."""
    colours = _coloured(links)
    ends = links.join(colours.toDF("src", "colour"), "src").join(colours.toDF("dst", "other"), "dst")
    within = stored_by(ends.where("colour = other").select("src", "dst", "colour"), "links", "dst")
    found = stored_by(colours.where("id = colour").withColumn("new", F.lit(True)), "members", "id")
    while not (last := found.where("new")).isEmpty():
        before = last.select(F.col("id").alias("dst")).join(within, "dst").select(F.col("src").alias("id"), "colour").distinct()
        more = before.join(found.select("id"), "id", "left_anti").withColumn("new", F.lit(True))
        found = stored_by(found.withColumn("new", F.lit(False)).unionByName(more), "members", "id")
    done = found.select("id")
    left = within.join(done.toDF("src"), "src", "left_anti").join(done.toDF("dst"), "dst", "left_anti").select("src", "dst")
    return found.select("id", F.col("colour").alias("component")), stored_by(left, "links", "src")


def _with_bridged(known: DataFrame, into: DataFrame) -> DataFrame:
    """Add the bridged vertices to ``known``, which lacks those that are their own component.

    A bridged vertex is on a cycle if a vertex that leads to it is in the
    component of its heir, and then that is its component too.
    """
    of_src, of_heir = known.toDF("src", "_src"), known.toDF("heir", "_heir")
    both = into.join(of_src, "src", "left").join(of_heir, "heir", "left")
    heirs = F.coalesce("_heir", "heir")
    joined = both.where(F.coalesce("_src", "src") == heirs).select("id", heirs.alias("component")).distinct()
    return stored(known.unionByName(joined), "components")


def strong_components(arcs: DataFrame) -> DataFrame:
    """``(id, component)`` for every vertex on a link; the component is its smallest vertex.

    ``arcs`` has columns ``src`` and ``dst``. Repeats, self links and links
    with a null end change nothing. A vertex on no cycle is its own component.
    An empty table gives no rows.
    """
    links = first = stored_by(dealt(arcs.where("src != dst").select("src", "dst"), "src").distinct(), "links", "src")
    known = first.select(F.col("src").alias("id"), F.col("dst").alias("component")).limit(0)
    bridged: list[DataFrame] = []
    turn = 0
    if first.isEmpty():
        return known
    links, best, members = _gathered(first)
    while not links.isEmpty():
        went = [FEW, FEW]
        while max(went[-2:]) >= FEW and not links.isEmpty():
            links, into, n = _shortened(links, turn)
            bridged.append(into)
            went.append(n)
            turn += 1
        if not links.isEmpty():
            found, links = _components_by_colour(links)
            known = stored(known.unionByName(found), "components")
    for into in reversed(bridged):
        known = _with_bridged(known, into)
    # The best connected vertex is missing where it is its own component.
    its = known.join(best, "id").first() or best.select(F.col("id").alias("component")).first()
    known = known.unionByName(members.select("id", F.lit(its["component"]).alias("component"))).distinct()
    smallest = known.groupBy("component").agg(F.min(F.least("id", "component")).alias("smallest"))
    # The vertex that names a component need not be among its rows.
    named = known.join(smallest, "component").select("id", "smallest").unionByName(smallest.toDF("id", "smallest")).distinct()
    vertices = first.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    return vertices.join(named, "id", "left").select("id", F.coalesce("smallest", "id").alias("component"))
