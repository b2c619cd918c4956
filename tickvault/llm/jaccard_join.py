"""Exact self-join of documents by the Jaccard similarity of their word shingles.

Jaccard distance is a metric, so a pivot document tells much about pairs near
it: two documents whose distances to a pivot differ by more than the radius
cannot be linked. Documents are placed in the region of every pivot they could
share a partner with, and each region is joined exactly:

1. One pass finds each document's shingle set, its fingerprint and a
   fixed-size sketch of how frequent shingles are. Equal sets are one node.
2. Documents within the radius share a shingle among the rarest fifth of
   their sets. All documents with such a shingle in common go to the region of
   the smallest among them, its pivot. Documents of sizes too different to
   link never meet, so a region holds little besides near copies.
3. In a region the pivot's distances come first. Whoever lies within the
   radius is linked; every other pair is compared only if the distances to all
   earlier pivots allow a link and no chain of links joins it already.
4. A region too large for one task is first linked to a few lead documents in
   slices. Only documents outside the largest cluster that forms are then
   compared with the rest, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault.llm.components import connected_components
from tickvault.llm.words import mix, shingle_set
from tickvault.session import bound_batches, checkpoint_root, prepare

BUCKETS = 1 << 18          # size of the frequency sketch
SLICE = 1 << 14            # buckets sent in one row
REGION_ROWS = 1000         # documents of a region that one task joins
REGION_SHINGLES = 4_000_000
LEADS = 16                 # lead documents of a large region
SPARE = 10                 # one in so many shingles is looked at beyond the least needed


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(46)).astype(np.int64)


def _fingerprint(shingles: np.ndarray) -> int:
    total = mix(shingles + np.uint64(0x9E3779B97F4A7C15)).sum(dtype=np.uint64)
    return int(mix(np.array([total + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def _scan_sets(width: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("node", pa.int64()),
                        ("slice", pa.int32()), ("counts", pa.binary())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            sizes, nodes = [], []
            for text in batch.column(1):
                s = shingle_set(text.as_py(), width)
                counts += np.bincount(_bucket(s), minlength=BUCKETS) if len(s) > 5000 else 0
                if len(s) <= 5000:
                    np.add.at(counts, _bucket(s), 1)
                sizes.append(len(s))
                nodes.append(_fingerprint(s) if len(s) else None)
            n = len(sizes)
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                                   pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], schema=schema)
        if counts.any():
            parts = [c.astype("<i8").tobytes() for c in counts.reshape(-1, SLICE)]
            n = len(parts)
            yield pa.record_batch([pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()),
                                   pa.array(range(n), pa.int32()), pa.array(parts, pa.binary())], schema=schema)
    return scan


def _add_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the sketch slices of all tasks; memory stays at one copy of each slice."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for k, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
            part = np.frombuffer(counts.as_buffer(), "<i8")
            total[k] = total[k] + part if k in total else part
    if total:
        yield pa.record_batch([pa.array(list(total), pa.int32()),
                               pa.array([v.tobytes() for v in total.values()], pa.binary())],
                              names=["slice", "counts"])


def _frequency_levels(scanned: DataFrame) -> np.ndarray:
    """How far each sketch bucket lies above the average, as a power of two.

    The sketch has a fixed size, whatever the corpus; it only decides the
    order of shingles, so its errors cost time but never a link.
    """
    slices = (scanned.filter("slice IS NOT NULL").select("slice", "counts")
              .repartition(BUCKETS // SLICE, "slice").mapInArrow(_add_slices, "slice int, counts binary"))
    counts = np.zeros(BUCKETS, np.int64)
    for row in slices.collect():
        counts[row["slice"] * SLICE:(row["slice"] + 1) * SLICE] += np.frombuffer(bytes(row["counts"]), "<i8")
    return np.log2(np.maximum(1.0, counts - 1.5 * counts.mean())).astype(np.uint8)


def _rare_shingles(width: int, percent: int, levels):
    """Rows (shingle, salt, node, size) of each document's rarest shingles.

    Sizes are grouped in doublings; a document near the upper end of its group
    also joins the next one, so that every pair of linkable sizes meets.
    Frequent shingles are salted, the more the more frequent they are, which
    keeps the rows that meet few even in large families of near copies.
    """
    schema = pa.schema([("shingle", pa.int64()), ("salt", pa.int32()), ("node", pa.int64()), ("size", pa.int32())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level, seen = levels.value, set()
        for batch in batches:
            out: list[tuple[np.ndarray, ...]] = []
            for text in batch.column(0):
                s = shingle_set(text.as_py(), width)
                n = len(s)
                node = _fingerprint(s) if n else 0
                if not n or node in seen:
                    continue
                seen.add(node)
                lv = level[_bucket(s)].astype(np.int64)
                keep = np.argsort(lv, kind="stable")[:n - -(-percent * n // 100) + 1 + n // SPARE]
                salt = np.where(lv[keep] > 5, 1 + (node & ((1 << np.maximum(0, lv[keep] - 5)) - 1)), 0).astype(np.int32)
                for group in {n.bit_length(), (n * 100 // percent).bit_length()}:
                    out.append((mix(s[keep] + np.uint64(group)).view(np.int64), salt,
                                np.full(len(keep), node), np.full(len(keep), n, np.int32)))
            if out:
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*out)], schema=schema)
    return rows


def _similar(a: int, b: int, shared: np.ndarray | int, percent: int):
    return 100 * shared >= percent * (a + b - shared)


class _Clusters:
    """Union-find over the documents of one region."""

    def __init__(self, labels: list[int]):
        first: dict[int, int] = {}
        self.label = np.array([first.setdefault(x, i) for i, x in enumerate(labels)])

    def join(self, i: int, others: np.ndarray) -> None:
        self.label[np.isin(self.label, self.label[np.append(others, i)])] = self.label[i]


def link_region(nodes: list[int], sets: list[np.ndarray], percent: int,
                labels: list[int] | None = None, asking: list[bool] | None = None) -> list[tuple[int, int]]:
    """Links that join all linked documents of a region, found exactly.

    ``labels`` names clusters known already, ``asking`` the documents whose
    pairs are still open (all by default). Every asking document becomes the
    pivot in turn and is compared with those that may still matter: in another
    cluster, of a linkable size, and within the radius by the triangle
    inequality at every earlier pivot.
    """
    size = np.array([len(s) for s in sets])
    starts = np.concatenate(([0], np.cumsum(size)))
    flat = np.concatenate(sets)
    radius = 1 - percent / 100 + 1e-9
    clusters = _Clusters(labels or list(range(len(sets))))
    done = np.zeros(len(sets), bool)
    gap = np.zeros((0, len(sets)))
    links = []
    for p in np.argsort(-size, kind="stable"):
        if asking is not None and not asking[p]:
            continue
        done[p] = True
        open_ = ~done & (clusters.label != clusters.label[p])
        open_ &= (100 * np.minimum(size, size[p]) >= percent * np.maximum(size, size[p]))
        for row in gap:
            if not np.isnan(row[p]):
                open_ &= ~(np.abs(row - row[p]) > radius)
        rest = np.flatnonzero(open_)
        if not len(rest):
            continue
        rows = flat if len(rest) == len(sets) else np.concatenate([sets[i] for i in rest])
        at = np.searchsorted(sets[p], rows)
        hit = sets[p][np.minimum(at, size[p] - 1)] == rows
        ends = np.concatenate(([0], np.cumsum(size[rest])))
        run = np.concatenate(([0], np.cumsum(hit)))
        shared = run[ends[1:]] - run[ends[:-1]]
        near = rest[_similar(size[rest], size[p], shared, percent)]
        if len(gap) < LEADS:
            row = np.full(len(sets), np.nan)
            row[rest] = 1 - shared / (size[rest] + size[p] - shared)
            row[p] = 0
            gap = np.vstack([gap, row])
        if len(near):
            clusters.join(p, near)
            links += [(nodes[p], nodes[i]) for i in near]
    return links


def _place_sets(width: int):
    schema = pa.schema([("pivot", pa.int64()), ("node", pa.int64()), ("shingles", pa.binary())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                part, out = batch.slice(lo, 256), []
                for node, text, pivots in zip(*(part.column(i) for i in range(3))):
                    s = shingle_set(text.as_py(), width)
                    if _fingerprint(s) == node.as_py():
                        out += [(p, node.as_py(), s.tobytes()) for p in pivots.as_py()]
                if out:
                    yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
    return place


def _placed(texts: DataFrame, nodes: DataFrame, members: DataFrame, width: int) -> DataFrame:
    """The shingle set of every member, once for each region it belongs to.

    Of different texts with one id, only those whose fingerprint is the node's are placed. Should several
    have equal sets, the node comes more than once, which adds no links to others.
    """
    wanted = members.groupBy("node").agg(F.collect_set("pivot").alias("pivots")).join(nodes, "node")
    return (texts.join(wanted.hint("shuffle_hash"), texts.doc_id == wanted.first_doc)
            .select("node", "text", "pivots", F.xxhash64("text").alias("digest")).dropDuplicates(["node", "digest"])
            .select("node", "text", "pivots")
            .mapInArrow(_place_sets(width), "pivot long, node long, shingles binary"))


def _links_table(links: list[tuple[int, int]]) -> pa.Table:
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _sets(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), np.uint64) for x in column]


def _link_large(placed: DataFrame, percent: int) -> DataFrame:
    """Links of regions that exceed one task (step 4 of the module's outline)."""
    def near_leads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for node, own, leads in zip(*(batch.column(i) for i in range(3))):
                s = np.frombuffer(own.as_buffer(), np.uint64)
                for lead in leads:
                    t = np.frombuffer(lead["shingles"].as_buffer(), np.uint64)
                    if _similar(len(s), len(t), len(np.intersect1d(s, t, assume_unique=True)), percent):
                        links.append((lead["node"].as_py(), node.as_py()))
            yield from _links_table(links).to_batches()

    def compare(table: pa.Table) -> pa.Table:
        return _links_table(link_region(table["node"].to_pylist(), _sets(table["shingles"]), percent,
                                        table["cluster"].to_pylist(), table["asking"].to_pylist()))

    placed = placed.checkpoint()
    order = Window.partitionBy("pivot").orderBy(F.xxhash64("node"), "node")
    leads = (placed.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= LEADS)
             .groupBy("pivot").agg(F.collect_list(F.struct("node", "shingles")).alias("leads")))
    links = (placed.join(leads, "pivot").select("node", "shingles", "leads")
             .mapInArrow(near_leads, "a long, b long").checkpoint())
    found = connected_components(links)
    members = (placed.join(found, "node", "left")
               .withColumn("cluster", F.coalesce("component", "node")).drop("component"))
    largest = (members.groupBy("pivot", "cluster").count()
               .groupBy("pivot").agg(F.max_by("cluster", F.struct("count", "cluster")).alias("largest"),
                                     F.sum("count").alias("n"), F.max("count").alias("n_largest"))
               .select("pivot", "largest", F.ceil(F.col("n") / REGION_ROWS).alias("blocks"),
                       F.ceil((F.col("n") - F.col("n_largest")) / REGION_ROWS).alias("open_blocks"))
               .filter("open_blocks > 0"))
    members = members.join(largest, "pivot")
    block = lambda n: F.pmod(F.xxhash64("node"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    columns = ["pivot", "node", "shingles", "cluster"]
    asking = (members.filter("cluster <> largest")
              .select(*columns, F.lit(True).alias("asking"), block("open_blocks").alias("i"), every("blocks").alias("j")))
    others = members.select(*columns, F.lit(False).alias("asking"), every("open_blocks").alias("i"),
                            block("blocks").alias("j"))
    # rows lie by pivot; without a new deal all blocks of a region would meet in one task
    blocks = asking.union(others).repartition("pivot", "i", "j")
    return links.union(blocks.groupBy("pivot", "i", "j").applyInArrow(compare, "a long, b long"))


def jaccard_components(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents joined by chains of near copies.

    Two documents are linked when ``100 * |A & B| >= percent * |A | B|`` for
    their sets of distinct ``width``-word shingles, lower-cased in A-Z.
    Returns one row per input row: ``doc_id``, ``n_shingles`` (set size) and
    ``component_id``, the smallest id that links reach, itself included.

    A null, empty or blank text has no shingles and no links. Repeated rows
    are links like any other and are all returned. A row with a null id is
    returned with a null component and links nothing. Other columns are ignored.
    """
    spark = bound_batches(prepare(docs.sparkSession))
    checkpoint_root(spark)
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    scanned = texts.mapInArrow(
        _scan_sets(width), "doc_id long, n_shingles long, node long, slice int, counts binary").checkpoint()
    levels = spark.sparkContext.broadcast(_frequency_levels(scanned))
    sets = scanned.filter("slice IS NULL").select("doc_id", "n_shingles", "node")
    nodes = (sets.filter("doc_id IS NOT NULL AND node IS NOT NULL")
             .groupBy("node").agg(F.min("doc_id").alias("first_doc")))

    rare = (texts.filter("doc_id IS NOT NULL").select("text")
            .mapInArrow(_rare_shingles(width, percent, levels), "shingle long, salt int, node long, size int"))
    same = Window.partitionBy("shingle", "salt")
    met = (rare.withColumn("low", F.min("node").over(same)).withColumn("high", F.max("node").over(same))
           .filter("low < high OR salt > 0").checkpoint())
    hot = met.filter("salt > 0")
    lowest = (hot.groupBy("shingle").agg(F.min("low").alias("pivot"), F.max("high").alias("high"))
              .filter("pivot < high").drop("high"))
    members = (met.filter("salt = 0").select(F.col("low").alias("pivot"), "node", "size")
               .union(hot.join(lowest, "shingle").select("pivot", "node", "size"))
               .groupBy("pivot", "node").agg(F.first("size").alias("size"), F.count("*").alias("shared")))
    # Linked documents share one rare shingle more for every SPARE shingles of
    # the smaller. So each may leave the regions where it shares fewest, as long
    # as both together give up less than that; this spares most documents with
    # no more than a passage in common.
    fewest = Window.partitionBy("node").orderBy("shared", "pivot")
    spare = F.floor(F.floor(F.col("size") * percent / (100 * SPARE) - 1e-6) / 2)
    members = members.withColumn("given_up", F.sum("shared").over(fewest)).filter(F.col("given_up") > spare).checkpoint()
    regions = (members.groupBy("pivot").agg(F.count("*").alias("n"), F.sum("size").alias("total")).filter("n > 1")
               .select("pivot", ((F.col("n") > REGION_ROWS) | (F.col("total") > REGION_SHINGLES)).alias("large")))
    members = members.join(regions, "pivot").select("pivot", "node", "large").checkpoint()

    def link(table: pa.Table) -> pa.Table:
        return _links_table(link_region(table["node"].to_pylist(), _sets(table["shingles"]), percent))

    links = (_placed(texts, nodes, members.filter("NOT large"), width)
             .groupBy("pivot").applyInArrow(link, "a long, b long"))
    large = members.filter("large")
    if not large.isEmpty():
        links = links.union(_link_large(_placed(texts, nodes, large, width), percent))
    found = connected_components(links)
    grouped = (nodes.join(found, "node", "left")
               .select("node", "first_doc", F.coalesce("component", "node").alias("component")))
    first = grouped.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    named = grouped.join(first, "component").select("node", "component_id")
    return (sets.join(named, "node", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))
