"""Splitting a table into shards of nearly equal bytes along its metadata.

The rows are the points of a k-d tree over the metadata columns.  Every node is
cut at the weighted median of its widest column, all nodes of a level at once,
until a leaf holds the target bytes; leaves are the shards, so a shard holds rows
with similar metadata.  A median is found digit by digit from sums per bin, and
the driver sees only the cuts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ..sources.tables import load_table
from .texts import checkpointed

#: A row's place along a column: 31 bits for the value, 32 to order rows with the same value.
VALUE_BITS, TIE_BITS = 31, 32
DIGIT_BITS = 16
#: Parts a shard is numbered in, so that no task numbers a whole shard.
PARTS = 256


@dataclass
class Node:
    """A leaf with ``shards`` shards from number ``first``, or after the cut a test with two branches."""

    first: int
    shards: int
    column: str = ""
    cut: int = 0
    below: Node | None = None
    above: Node | None = None

    def assign(self) -> Column:
        if not self.below:
            return F.lit(self.first)
        return F.when(F.col(self.column) < self.cut, self.below.assign()).otherwise(self.above.assign())

    def leaves(self) -> list[Node]:
        return self.below.leaves() + self.above.leaves() if self.below else [self]


def _places(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Each column's values as whole numbers of ``VALUE_BITS`` bits; numbers keep their order, nulls come first."""
    numeric = [c for c in columns if isinstance(rows.schema[c].dataType, NumericType)]
    ends = rows.agg(F.lit(0), *[f(F.col(c).cast("double")) for c in numeric for f in (F.min, F.max)]).first()[1:]
    top = (1 << VALUE_BITS) - 2
    for k, c in enumerate(columns):
        if c in numeric:
            low, high = ends[2 * numeric.index(c) :][:2]
            share = (F.col(c).cast("double") - F.lit(low)) / F.lit((high - low) or 1.0) if low is not None else F.lit(None).cast("double")
            value = F.when(F.isnan(share), 0).otherwise(F.greatest(F.lit(0), F.least(F.lit(top), F.floor(share * top)))) + 1
        else:
            value = F.shiftrightunsigned(F.xxhash64(c), 64 - VALUE_BITS)
        tie = F.shiftrightunsigned(F.xxhash64("_id", F.lit(k)), 64 - TIE_BITS)
        rows = rows.withColumn(f"_at{k}", F.coalesce(value, F.lit(0)).cast("long") * F.lit(1 << TIE_BITS) + tie)
    return rows


def _medians(rows: DataFrame, wanted: dict[int, tuple[str, float]]) -> dict[int, int]:
    """For each node, the place in its column with the wanted bytes before it, to the nearest row."""
    place = F.coalesce(*[F.when(F.col("_node") == n, F.col(c)) for n, (c, _) in wanted.items()])
    rows = rows.where(F.col("_node").isin(list(wanted))).select("_node", "_size", place.alias("_place"))
    prefix, before = dict.fromkeys(wanted, 0), dict.fromkeys(wanted, 0)
    lookup = lambda values: F.coalesce(*[F.when(F.col("_node") == n, F.lit(v)) for n, v in values.items()])
    for shift in range(64 - DIGIT_BITS, -1, -DIGIT_BITS):
        inside = rows if shift + DIGIT_BITS == 64 else rows.where(F.shiftrightunsigned("_place", shift + DIGIT_BITS) == lookup(prefix))
        sums = inside.groupBy("_node", F.shiftrightunsigned("_place", shift).alias("_bin")).agg(F.sum("_size").alias("_sum"))
        upto = F.sum("_sum").over(Window.partitionBy("_node").orderBy("_bin")) + lookup(before)
        reached = sums.withColumn("_upto", upto).where(F.col("_upto") >= lookup({n: b for n, (_, b) in wanted.items()}))
        for r in reached.groupBy("_node").agg(F.min(F.struct("_bin", "_upto", "_sum")).alias("m")).select("_node", "m.*").collect():
            prefix[r["_node"]], before[r["_node"]] = r["_bin"], r["_upto"] - r["_sum"]
            last = r["_sum"]
            if shift == 0 and before[r["_node"]] + last - wanted[r["_node"]][1] <= wanted[r["_node"]][1] - before[r["_node"]]:
                prefix[r["_node"]] += 1
    return prefix


def kd_tree_shards(rows: DataFrame, id: str, size: str, columns: list[str], target_bytes: int | None = None, shards: int | None = None) -> DataFrame:
    """Add ``shard`` and ``slot`` (its place in the shard, from 0 without gaps); columns of these names are replaced.

    Give either the bytes of a shard or the number of shards.  Rows with equal
    ids and metadata stay together; a null size counts as 0.  A shard misses its
    share by no more than about one row's size; with fewer rows than shards, some
    shards stay empty.
    """
    rows = rows.drop("shard", "slot").withColumns({"_id": F.col(id).cast("string"), "_size": F.coalesce(F.col(size).cast("long"), F.lit(0))})
    rows = checkpointed(_places(rows, columns))
    if shards is None:
        shards = max(1, -(-(rows.agg(F.sum("_size")).first()[0] or 0) // target_bytes))
    tree = Node(0, shards)
    places = [f"_at{k}" for k in range(len(columns))]
    while open := {n.first: n for n in tree.leaves() if n.shards > 1}:
        placed = rows.withColumn("_node", tree.assign()).where(F.col("_node").isin(list(open)))
        extent = [(F.max(p) - F.min(p)).alias(p) for p in places]
        found = {r["_node"]: r for r in placed.groupBy("_node").agg(F.sum("_size").alias("_sum"), *extent).collect()}
        wanted = {n: (max(places, key=lambda p: r[p]), r["_sum"] * (open[n].shards // 2) / open[n].shards) for n, r in found.items()}
        cuts = _medians(placed, wanted) if wanted else {}
        for n, node in open.items():
            half = node.shards // 2
            node.column, node.cut = wanted.get(n, (places[0], 0))[0], cuts.get(n, 0)
            node.below, node.above = Node(n, half), Node(n + half, node.shards - half)
    part = F.pmod(F.xxhash64("_id"), F.lit(PARTS))
    rows = rows.withColumns({"shard": tree.assign(), "_part": part})
    sizes = rows.groupBy("shard", "_part").agg(F.count("*").alias("_n"))
    starts = sizes.select("shard", "_part", (F.sum("_n").over(Window.partitionBy("shard").orderBy("_part")) - F.col("_n")).alias("_start"))
    within = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("_id", *places)) - 1
    rows = rows.withColumn("_within", within).join(F.broadcast(starts) if shards <= 4096 else starts, ["shard", "_part"])
    return rows.withColumn("slot", (F.col("_start") + F.col("_within")).cast("long")).drop("_id", "_size", "_part", "_start", "_within", *places)


def document_shards_job(spark: SparkSession, source: str, shards: int = 40) -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal bytes, near in language, source and length."""
    text = F.coalesce("text", F.lit(""))
    documents = load_table(spark, source, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), "lang", "source")
    placed = kd_tree_shards(documents, "doc_id", "size", ["lang", "source", "size"], shards=shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
