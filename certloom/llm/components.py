"""Connected components of a link table, without collecting links or nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from certloom.llm.common import staged


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """``links`` (u, v) with the smallest of ``u`` and all its neighbours as ``low``.

    Links to a common node fill little space in files and much in memory, so their
    join is never chosen by the size of the files, which would send it through the driver.
    """
    low = links.groupBy("u").agg(F.min("v").alias("m"))
    low = low.select(F.col("u").alias("w"), F.least("u", "m").alias("low"))
    return links.join(low.hint("merge"), F.col("u") == F.col("w")).select("u", "v", "low")


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Rows (node, root) for every node with a link; root is the component's smallest node.

    Alternates two contractions until nothing changes: first every larger
    neighbour of a node is linked to the node's smallest neighbour, then every
    smaller one. Each round moves links towards the smallest node of the
    component, so the number of rounds grows with the logarithm of its diameter,
    and the links never grow in number. Every round is written to the shared
    checkpoint folder. Self-links and links with a null end are ignored.
    """
    links = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    links = staged(links.where("u > v").distinct(), "links")
    mark = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _smallest_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        small = _smallest_neighbour(large.distinct())
        small = small.select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v"))
        links = staged(small.where("u != v").distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == mark or not state[0]:
            break
        mark = state
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)
