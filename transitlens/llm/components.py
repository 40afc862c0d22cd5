"""Connected components of a graph that is spread over the cluster, and joins on uneven keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.session import scratch_table

SHARES = 1000


def join_uneven(rows: DataFrame, table: DataFrame, key: str, total: int) -> DataFrame:
    """Join ``rows`` with ``table``, in which each key stands once, however many rows a key has.

    ``table`` has a column ``n``, the number of rows of its key out of ``total``.
    Keys with over a thousandth of all rows, so fewer than a thousand, are
    broadcast and their rows stay where they are; the others are shuffled.
    """
    frequent = F.broadcast(table.where(F.col("n") * SHARES > total))
    rest = rows.join(F.broadcast(frequent.select(key)), key, "left_anti")
    return rows.join(frequent, key).unionByName(rest.join(table, key)).drop("n")


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that can be reached from each node of ``links`` (columns a, b): node, root.

    Large stars and small stars in turn: every node passes the smallest node it
    knows to its larger neighbours, then to its smaller ones. The links shrink
    to one star for each component, after about log n turns. Each turn is stored
    in the shared folder, so the plan stays short and a lost executor costs one
    turn. Links with a null end or from a node to itself don't count.
    """
    links = scratch_table(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                          .where("a <> b").distinct())
    before, total = None, links.count()
    while True:
        # Larger neighbours learn the smallest node known here.
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"), F.count("*").alias("n"))
        stars = (join_uneven(both.where("b > a"), least, "a", 2 * total)
                 .select(F.col("b").alias("a"), F.col("root").alias("b")))
        links = scratch_table(stars.where("a <> b").distinct())
        # Smaller neighbours, too.
        least = links.groupBy("a").agg(F.min("b").alias("root"))
        down = links.join(least, "a")
        stars = (down.select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .unionByName(least.withColumnRenamed("root", "b")))
        links = scratch_table(stars.where("a <> b").distinct())
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.sum(F.hash("a", "b"))).first()
        if now == before:
            roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
        before, total = now, now[0]
