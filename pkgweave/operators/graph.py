"""The package dependency graph: edges, closure, cycles and reach.

Packages are vertices ``(system, key)``. A resource edge ``A -> B`` exists when some version of
A requires a module some version of B provides; an association edge comes from the curated
co-occurrence table. Versions are dropped and rows de-duplicated *before* the resource join,
so a hub module required by a quarter of all packages joins once per distinct package, and
AQE's skew handling splits what remains.

Closure, reach and cycles search from all sources at once: each vertex keeps the sources that reach it
as packed sets (see :mod:`packed`) and hands new ones on along its edges until nothing changes. Pairs
are built only for the closure, whose answer they are.

Reach sizes and cycles first look at one hub, a vertex with many edges both ways. All that reach the hub
also reach everything the hub reaches, so that part is counted once and left out of the search.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.names import key_column, package_key
from ..functions.ranking import global_rank
from ..session import cut, stored
from . import packed

EDGE_COLS = ["src_system", "src_key", "dst_system", "dst_key"]
MAX_ROUNDS = 1000


def _keyed(df: DataFrame, system: str, name: str, out_system: str, out_key: str) -> list:
    return [F.col(system).alias(out_system), key_column(df, system, name).alias(out_key)]


def resource_edges(requires: DataFrame, provides: DataFrame) -> DataFrame:
    """``src -> dst`` when a version of src requires a resource a version of dst provides."""
    need = requires.select(*_keyed(requires, "system", "package", "src_system", "src_key"),
                           "resource").distinct()
    offer = provides.select(*_keyed(provides, "system", "package", "dst_system", "dst_key"),
                            "resource").distinct()
    return need.join(offer, "resource").select(*EDGE_COLS).distinct()


def association_graph_edges(associations: DataFrame) -> DataFrame:
    """Every curated association as a ``src -> dst`` edge between package keys, no threshold."""
    return associations.select(
        F.col("src_system"), key_column(associations, "src_system", "src", "src_key").alias("src_key"),
        F.col("dst_system"), key_column(associations, "dst_system", "dst", "dst_key").alias("dst_key")
    ).distinct()


def dependency_edges(requires: DataFrame, provides: DataFrame, associations: DataFrame,
                     only: str | None = None) -> DataFrame:
    """Edges the traversal follows: ``only`` = 'deps', 'assoc' or None for both kinds."""
    if only not in (None, "deps", "assoc"):
        raise ValueError(f"only must be None, 'deps' or 'assoc', not {only!r}")
    parts = []
    if only in (None, "deps"):
        parts.append(resource_edges(requires, provides)
                     .withColumn("via_deps", F.lit(True)).withColumn("via_assoc", F.lit(False)))
    if only in (None, "assoc"):
        parts.append(association_graph_edges(associations)
                     .withColumn("via_deps", F.lit(False)).withColumn("via_assoc", F.lit(True)))
    out = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return out.groupBy(*EDGE_COLS).agg(F.max("via_deps").alias("via_deps"),
                                       F.max("via_assoc").alias("via_assoc"))


def named_packages(packages: DataFrame, requires: DataFrame, provides: DataFrame,
                   associations: DataFrame) -> DataFrame:
    """Every ``(system, key)`` named by packages, requires, provides or associations."""
    out = packages.select("system", key_column(packages, "system", "name").alias("key"))
    for t in (requires, provides):
        out = out.union(t.select("system", key_column(t, "system", "package").alias("key")))
    for end in ("src", "dst"):
        out = out.union(associations.select(
            f"{end}_system", key_column(associations, f"{end}_system", end, f"{end}_key")))
    return out.distinct()


def strong_associations(associations: DataFrame, min_confidence: float = 0.8,
                        sigmas: float = 3.0) -> DataFrame:
    """Confident edges whose lift is at least ``sigmas`` deviations above their source's mean."""
    edges = associations.distinct().withColumn(
        "src_key", package_key(F.col("src_system"), F.col("src")))
    stats = edges.groupBy("src_system", "src_key").agg(
        F.avg("lift").alias("_mean"),
        F.coalesce(F.stddev_samp("lift"), F.lit(0.0)).alias("_sd"))
    return (edges.join(stats, ["src_system", "src_key"])
            .filter((F.col("confidence") >= min_confidence)
                    & (F.col("lift") >= F.col("_mean") + F.lit(sigmas) * F.col("_sd")))
            .select("src_system", "src", "src_key", "dst_system", "dst", "confidence", "lift"))


def vertices(edges: DataFrame) -> DataFrame:
    """Every package named by an edge: ``system, key``."""
    return (edges.select(F.col("src_system").alias("system"), F.col("src_key").alias("key"))
            .union(edges.select(F.col("dst_system").alias("system"), F.col("dst_key").alias("key")))
            .distinct())


class IndexedGraph:
    """The edge table with every vertex given a dense ``long`` id.

    Closure rows are then three numbers instead of four strings, which keeps the shuffles and
    checkpoints of the traversal small; names are joined back once at the end.
    """

    def __init__(self, edges: DataFrame):
        e = cut(edges.select(*EDGE_COLS).distinct())
        self.ids = stored(global_rank(vertices(e), [F.col("system"), F.col("key")], "vid")
                       .withColumn("vid", F.col("vid").cast("long")))
        src = self.ids.select(F.col("system").alias("src_system"), F.col("key").alias("src_key"),
                              F.col("vid").alias("src"))
        dst = self.ids.select(F.col("system").alias("dst_system"), F.col("key").alias("dst_key"),
                              F.col("vid").alias("dst"))
        self.edges = stored(e.join(src, ["src_system", "src_key"]).join(dst, ["dst_system", "dst_key"])
                            .select("src", "dst"))
        self.links = self.edges.filter("src <> dst").select(F.col("src").alias("vid"), F.col("dst").alias("next"))

    def named(self, df: DataFrame, id_col: str, system: str, key: str) -> DataFrame:
        names = self.ids.select(F.col("vid").alias(id_col), F.col("system").alias(system),
                                F.col("key").alias(key))
        return df.join(names, id_col).drop(id_col)

    def starts(self, sources: DataFrame | None = None) -> DataFrame:
        """Every vertex, or those of ``sources`` (``vid``), as the start of a search that has its number."""
        return (self.ids if sources is None else sources).select(F.col("vid").alias("no"), "vid")

    def closure(self, sources: DataFrame | None = None, max_rounds: int = MAX_ROUNDS) -> DataFrame:
        """``src, dst, depth`` over vertex ids; ``sources`` (``vid``) limits the start set."""
        sets = packed.first_reached(self.starts(sources), self.links, max_rounds, "closure")
        return packed.unpacked(sets).select(F.col("no").alias("src"), F.col("vid").alias("dst"), "depth")

    def reach(self, sources: DataFrame | None = None, max_rounds: int = MAX_ROUNDS) -> DataFrame:
        """Which vertices reach each vertex, itself included, as packed sets: ``vid, part, bits``."""
        return packed.reached(self.starts(sources), self.links, max_rounds, "reach")

    @cached_property
    def sides(self) -> DataFrame:
        """``vid, above, below``: whether each vertex reaches the hub, and whether the hub reaches it."""
        ends = self.links.select("vid", F.lit(1).alias("out"), F.lit(0).alias("in")).union(
            self.links.select("next", F.lit(0), F.lit(1)))
        hub = (ends.groupBy("vid").agg((F.sum("out") * F.sum("in")).alias("ways"))
               .orderBy(F.desc("ways"), "vid").limit(1).select("vid"))
        # Negative ids stand for the same graph with its edges turned round.
        both = stored(self.links.union(self.links.select(-F.col("next"), -F.col("vid"))))
        starts = hub.select(F.lit(0).cast("long").alias("no"), "vid").union(hub.select(F.lit(0).cast("long"), -F.col("vid")))
        found = packed.reached(starts, both, MAX_ROUNDS, "search around the hub").select(F.col("vid").alias("at"))
        reached = found.groupBy(F.abs("at").alias("vid")).agg(F.min("at").alias("low"), F.max("at").alias("high"))
        return stored(self.ids.select("vid").join(reached, "vid", "left").select(
            "vid", F.coalesce(F.col("low") < 0, F.lit(False)).alias("above"),
            F.coalesce(F.col("high") > 0, F.lit(False)).alias("below")))

    @cached_property
    def sided_links(self) -> DataFrame:
        """``links`` with the sides of both ends: ``vid, next, above, below, next_above, next_below``."""
        return self.links.join(self.sides, "vid").join(self.sides.toDF("next", "next_above", "next_below"), "next")

    @cached_property
    def outer_links(self) -> DataFrame:
        """``vid, next``: links for a search that leaves out what lies below the hub.

        Vertices above the hub stay out of what lies below it. The others never get above it; their
        ids are negative here, so that one search serves both.
        """
        return stored(self.sided_links.filter("not next_below").select("vid", "next").union(
            self.sided_links.filter("not above").select(-F.col("vid"), -F.col("next"))))


def indexed(edges: DataFrame | IndexedGraph) -> IndexedGraph:
    return edges if isinstance(edges, IndexedGraph) else IndexedGraph(edges)


def closure(edges: DataFrame, max_rounds: int = MAX_ROUNDS,
            sources: DataFrame | None = None) -> DataFrame:
    """All reachable pairs with their shortest distance; each vertex reaches itself at 0.

    ``sources`` (``system, key``) limits the start vertices; by default every edge vertex.
    Sources that have no edge reach only themselves.
    """
    g = IndexedGraph(edges)
    src_ids = None if sources is None else \
        sources.select("system", "key").distinct().join(g.ids, ["system", "key"]).select("vid")
    pairs = g.closure(src_ids, max_rounds)
    out = g.named(g.named(pairs, "src", "src_system", "src_key"), "dst", "dst_system", "dst_key") \
        .select(*EDGE_COLS, F.col("depth").cast("int"))
    if sources is not None:
        lone = (sources.select("system", "key").distinct().join(g.ids, ["system", "key"], "left_anti")
                .select(F.col("system").alias("src_system"), F.col("key").alias("src_key"),
                        F.col("system").alias("dst_system"), F.col("key").alias("dst_key"),
                        F.lit(0).alias("depth")))
        out = out.unionByName(lone)
    return out


def reach_sizes(edges: DataFrame | IndexedGraph, sources: DataFrame | None = None) -> DataFrame:
    """Per vertex: packages reachable including itself, and distinct direct successors.

    ``sources`` (``system, key``) limits the answer to those of them that have edges.
    """
    g = indexed(edges)
    ids = g.ids if sources is None else g.ids.join(sources.select("system", "key").distinct(), ["system", "key"])
    ids = stored(ids.join(g.sides, "vid"))
    starts = ids.filter("not (above and below)").select(
        F.col("vid").alias("no"), F.when(F.col("above"), F.col("vid")).otherwise(-F.col("vid")).alias("vid"))
    own = (packed.unpacked(packed.reached(starts, g.outer_links, MAX_ROUNDS, "reach"))
           .groupBy(F.col("no").alias("vid")).agg(F.count(F.lit(1)).alias("own")))
    shared = g.sides.agg(F.count_if("below").alias("shared"))
    direct = g.edges.groupBy(F.col("src").alias("vid")).agg(F.count(F.lit(1)).alias("n_direct"))
    size = F.coalesce("own", F.lit(0)) + F.when(F.col("above"), F.col("shared")).otherwise(0)
    return ids.join(own, "vid", "left").join(direct, "vid", "left").crossJoin(F.broadcast(shared)).select(
        "system", "key", size.alias("reach_size"), F.coalesce("n_direct", F.lit(0)).cast("bigint").alias("n_direct"))


def reverse_dependents(edges: DataFrame) -> DataFrame:
    """Per vertex: other vertices it is reachable from, and other vertices with an edge to it."""
    g = IndexedGraph(edges)
    members = F.aggregate("bits", F.lit(0).cast("long"), lambda n, word: n + F.bit_count(word))
    sizes = g.reach().groupBy("vid").agg(F.sum(members).alias("n_reached"))
    direct = g.links.groupBy(F.col("next").alias("vid")).agg(F.count(F.lit(1)).alias("n_direct_dependents"))
    return (g.ids.join(sizes, "vid").join(direct, "vid", "left")
            .select("system", "key", (F.col("n_reached") - 1).alias("n_dependents"),
                    F.coalesce("n_direct_dependents", F.lit(0)).cast("bigint")
                    .alias("n_direct_dependents")))


def cycles(edges: DataFrame) -> DataFrame:
    """Packages on a dependency cycle, grouped into strongly connected components.

    The hub's component are the packages both above and below it. No other component has packages on
    different sides of the hub, so the rest is searched side by side. Two packages reach each other
    exactly when the same packages reach both, themselves included. So components are groups reached
    by equal sets, told apart by a digest of the sets.
    """
    g = IndexedGraph(edges)
    links = stored(g.sided_links.filter("above = next_above and below = next_below and not (above and below)")
                   .select("vid", "next"))
    rest = g.sides.filter("not (above and below)").select("vid")
    part = F.sha2(F.concat_ws(",", F.col("part").cast("string"), F.col("bits").cast("array<string>")), 256)
    sets = (packed.reached(g.starts(rest), links, MAX_ROUNDS, "cycles").groupBy("vid")
            .agg(F.sha2(F.array_join(F.array_sort(F.collect_list(part)), ","), 256).alias("reach")))
    reach = cut(sets.union(g.sides.filter("above and below").select("vid", F.lit("hub"))).join(g.ids, "vid"))
    comp = reach.groupBy("reach").agg(F.min(F.concat_ws(":", "system", "key")).alias("component"),
                                      F.count(F.lit(1)).alias("size"))
    loops = g.edges.filter(F.col("src") == F.col("dst")).select(F.col("src").alias("vid"),
                                                                 F.lit(True).alias("_loop"))
    return (reach.join(comp, "reach").join(loops, "vid", "left")
            .filter((F.col("size") >= 2) | F.col("_loop").isNotNull())
            .select("system", "key", "component", "size"))


def approx_reach_sizes(edges: DataFrame, lg_config_k: int = 12,
                       max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Estimated reach per vertex by propagating HyperLogLog sketches along the edges.

    Each round a vertex's sketch absorbs the sketches of its direct successors; after as many
    rounds as the longest shortest path the sketch covers the vertex's whole reach. Memory per
    vertex is bounded by the sketch size instead of the reach.
    """
    e = cut(edges.select(*EDGE_COLS).distinct())
    v = vertices(e).withColumn("vid", F.concat_ws(":", "system", "key"))
    sk = cut(v.groupBy("system", "key").agg(F.hll_sketch_agg("vid", lg_config_k).alias("sk"))
             .withColumn("est", F.hll_sketch_estimate("sk")))
    rounds = 0
    while True:
        if rounds >= max_rounds:
            raise RuntimeError(f"reach estimation did not settle within {max_rounds} rounds")
        rounds += 1
        succ = (e.join(sk.select(F.col("system").alias("dst_system"), F.col("key").alias("dst_key"),
                                 "sk"), ["dst_system", "dst_key"])
                .select(F.col("src_system").alias("system"), F.col("src_key").alias("key"), "sk"))
        merged = (sk.select("system", "key", "sk").unionByName(succ)
                  .groupBy("system", "key").agg(F.hll_union_agg("sk", True).alias("sk"))
                  .withColumn("est", F.hll_sketch_estimate("sk")))
        merged = cut(merged)
        changed = (merged.alias("n").join(sk.alias("o"), ["system", "key"])
                   .filter(F.col("n.est") != F.col("o.est")))
        done = changed.isEmpty()
        sk = merged
        if done:
            break
    return sk.select("system", "key", F.col("est").cast("bigint").alias("est_reach"))
