"""Nearest-neighbour search and clustering on watershed tillage profiles."""

from pyspark.sql import DataFrame

from tilth.operators.clustering import k_means
from tilth.operators.neighbours import nearest_neighbours
from tilth.plans.panels import PROFILE_COLUMNS
from tilth.workspace import checkpoint_rows

# In percentage points. Three percentages that sum to 100 occupy fewer than 4,000 such cells.
_GRID_CELL_SIZE = 2.0


def find_peers(profiles_df: DataFrame, k: int = 5) -> DataFrame:
    """Find each watershed's ``k`` nearest neighbours by Euclidean distance between profiles."""
    peers_df = nearest_neighbours(
        checkpoint_rows(profiles_df), "huc8", PROFILE_COLUMNS, k, extent=100.0
    )
    return peers_df.withColumnRenamed("neighbour", "peer_huc8")


def cluster_profiles(profiles_df: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster the tillage profiles with k-means and add a ``cluster_no`` column."""
    return k_means(
        checkpoint_rows(profiles_df), PROFILE_COLUMNS, num_clusters, _GRID_CELL_SIZE
    )
