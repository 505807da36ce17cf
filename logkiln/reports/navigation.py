"""Graph reports: page transitions, PageRank, click depth and groups of related scanners."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, every, when

from logkiln.functions.requests import is_success, path_clean
from logkiln.operators import graphs
from logkiln.operators.sessions import extract_page_transitions
from logkiln.runtime import checkpoint


def transitions(requests: DataFrame) -> DataFrame:
    """Count the occurrences and distinct IPs of each page-to-page transition."""
    transition_counts = checkpoint(
        extract_page_transitions(requests)
        .groupBy("from_path", "to_path")
        .agg(count("*").alias("moves"), count_distinct("remote_ip").alias("unique_ips"))
    )
    # A window would send all transitions from the home page to one task. Joining two checkpointed
    # DataFrames avoids this, because Spark splits skewed join partitions.
    totals = checkpoint(
        transition_counts.groupBy("from_path").agg(F.sum("moves").alias("moves_out"))
    )
    return transition_counts.join(totals, "from_path").select(
        *transition_counts.columns,
        (col("moves") / col("moves_out")).alias("from_share")
    )


def _build_page_graph(requests: DataFrame) -> DataFrame:
    return (
        extract_page_transitions(requests)
        .groupBy(col("from_path").alias("src"), col("to_path").alias("dst"))
        .agg(count("*").alias("weight"))
    )


def page_ranks(requests: DataFrame) -> DataFrame:
    """Compute each page's PageRank in the transition graph, weighted by transition count."""
    return graphs.page_rank(_build_page_graph(requests)).withColumnRenamed(
        "name", "path_clean"
    )


def click_depths(requests: DataFrame, home: str = "/") -> DataFrame:
    """Return each page's shortest-path distance from ``home`` and its predecessor on that path."""
    shortest_paths = graphs.shortest_paths(_build_page_graph(requests), home)
    return shortest_paths.withColumnsRenamed({"name": "path_clean", "via": "via_path"})


def scanner_groups(requests: DataFrame, max_addresses: int = 20) -> DataFrame:
    """Group IPs linked, directly or transitively, by probing the same rare, non-existent paths.

    A path is rare if it never succeeded and returned a 404 to between 2 and ``max_addresses`` IPs;
    a path requested by more is a common 404 and does not indicate coordination. Linking each IP to
    the path's minimum IP yields the same connected components as linking all pairs.
    """
    is_not_found = col("status") == 404
    # Encode successes as a null IP so that both conditions can be checked in one pass.
    path_ips = checkpoint(
        requests.filter(is_not_found | is_success())
        .select(path_clean(), when(is_not_found, col("remote_ip")).alias("remote_ip"))
        .filter("path_clean <> ''")
        .distinct()
    )
    is_rare = every(col("remote_ip").isNotNull()) & count("*").between(2, max_addresses)
    rare_paths = checkpoint(
        path_ips.groupBy("path_clean")
        .agg(F.min("remote_ip").alias("least_ip"), is_rare.alias("is_rare"))
        .filter("is_rare")
    )
    edges = checkpoint(
        path_ips.join(rare_paths, "path_clean")
        .groupBy(col("remote_ip").alias("src"), col("least_ip").alias("dst"))
        .agg(count("*").alias("probes"))
    )
    components = graphs.connected_components(edges).toDF("remote_ip", "group_id")
    group_sizes = checkpoint(
        components.groupBy("group_id").agg(count("*").alias("group_size"))
    )
    probe_counts = edges.groupBy(col("src").alias("remote_ip")).agg(
        F.sum("probes").alias("probes")
    )
    return (
        components.join(probe_counts, "remote_ip")
        .join(group_sizes, "group_id")
        .select("remote_ip", "group_id", "group_size", "probes")
    )
