"""Trader segmentation by unsupervised clustering rather than rule-based classification."""

from pyspark.sql import DataFrame, SparkSession

from fillscope.functions.frames import cast_to_doubles
from fillscope.market import Market
from fillscope.operators import segments


def cluster_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and standardized values of the five features used to cluster traders."""
    return cast_to_doubles(_build_feature_space(spark, data_dir).features())


def kmeans_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-means elbow curve, used to choose the number of clusters."""
    return _build_feature_space(spark, data_dir).elbow()


def trader_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each trader to one of four clusters, shown alongside their rule-based class."""
    return _build_feature_space(spark, data_dir).segment().members()


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's typical trader profile and closest archetype."""
    return cast_to_doubles(_build_feature_space(spark, data_dir).segment().profiles())


def cluster_pnl_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of net PnL per cluster."""
    return cast_to_doubles(_build_feature_space(spark, data_dir).segment().pnl_spread())


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project trader features onto the first two principal components."""
    return _build_feature_space(spark, data_dir).principal_components()


def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation matrix of eight trader metrics in long format, one row per cell."""
    return segments.metric_correlations(Market.in_folder(spark, data_dir).profiles)


def _build_feature_space(spark: SparkSession, data_dir: str) -> segments.FeatureSpace:
    return segments.FeatureSpace(Market.in_folder(spark, data_dir).profiles)
