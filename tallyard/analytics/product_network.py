"""Product co-occurrence graph: an edge connects products with at least two users in common."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.operators.communities import detect_communities
from tallyard.operators.components import connected_components
from tallyard.operators.cores import core_numbers
from tallyard.operators.graph import pagerank
from tallyard.operators.pairs import Baskets, symmetrize_pairs


def _build_directed_edges(baskets: Baskets) -> DataFrame:
    """Return each edge in both directions, weighted by the number of common users."""
    edges = baskets.pair_counts().withColumnRenamed("n", "weight")
    return symmetrize_pairs(edges, "vertex", "neighbour")


def _build_vertices(baskets: Baskets) -> DataFrame:
    return baskets.members.select(F.col("item").alias("vertex")).distinct()


def find_product_components(baskets: Baskets) -> DataFrame:
    """Label each product with its connected ``component`` (smallest product id) and its size."""
    components = connected_components(_build_vertices(baskets), baskets.pair_counts())
    labelled = components.select("vertex", "label", "n_members")
    return labelled.toDF("product_id", "component", "n_products")


def centrality(baskets: Baskets) -> DataFrame:
    """Return the degree and weighted PageRank of each non-isolated product."""
    return pagerank(_build_directed_edges(baskets)).withColumnRenamed(
        "vertex", "product_id"
    )


def cores(baskets: Baskets) -> DataFrame:
    """Return each product's degree and k-core number (``core``); both are 0 if it is isolated."""
    product_cores = _build_vertices(baskets).join(
        core_numbers(_build_directed_edges(baskets)), "vertex", "left"
    )
    return product_cores.fillna({"n_links": 0, "core": 0}).withColumnRenamed(
        "vertex", "product_id"
    )


def detect_product_communities(baskets: Baskets) -> DataFrame:
    """Label each non-isolated product with its ``community`` (smallest product id).

    ``inside_share`` is the fraction of the product's edge weight within its community. The giant
    component is split into communities, while small components remain intact.
    """
    communities = detect_communities(_build_directed_edges(baskets)).select(
        "vertex", "label", "n_members", "inside_share"
    )
    return communities.toDF("product_id", "community", "n_products", "inside_share")
