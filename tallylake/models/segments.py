"""K-means segmentation of card accounts by purchase frequency, mean amount and installment share."""

from dataclasses import asdict, dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.text import SEPARATOR
from tallylake.storage.lake import Lake
from tallylake.storage.scratch import Scratch

MODEL_TABLE = "models.account_segments"

_FEATURES = ("ln(purchases)", "ln(mean_cents)", "installment_share")
_SEED = 7


@dataclass(frozen=True)
class Segmentation:
    """Feature scaling parameters, and the cluster centers in scaled feature space."""

    means: list[float]
    scales: list[float]
    centers: list[list[float]]

    @classmethod
    def fit(cls, features_df: DataFrame, num_segments: int) -> "Segmentation":
        """Standardize the features to zero mean and unit variance, then cluster the accounts."""
        features = [F.expr(feature) for feature in _FEATURES]
        # A constant feature gets scale 0; floating-point noise in its stddev must not produce a huge scale.
        scales = [
            F.when(F.min(x) < F.max(x), F.try_divide(F.lit(1), F.stddev_pop(x)))
            for x in features
        ]
        stats = features_df.agg(
            F.count("*").alias("accounts"),
            F.array([F.zeroifnull(F.avg(x)) for x in features]).alias("means"),
            F.array([F.zeroifnull(scale) for scale in scales]).alias("scales"),
        ).first()
        scaler = cls(stats.means, stats.scales, [[0.0] * len(_FEATURES)])
        if not stats.accounts:
            return scaler
        vectors = features_df.select(
            array_to_vector(F.array(scaler._point())).alias("features")
        )
        model = KMeans(k=num_segments, seed=_SEED, maxIter=100, tol=1e-3).fit(vectors)
        return replace(
            scaler, centers=sorted(center.tolist() for center in model.clusterCenters())
        )

    @classmethod
    def load(cls, lake: Lake) -> "Segmentation":
        """Load the most recently saved segmentation."""
        return cls(**lake.read(MODEL_TABLE).first().asDict())

    def save(self, lake: Lake) -> None:
        """Overwrite ``MODEL_TABLE`` with a single row holding the scaling parameters and cluster centers."""
        columns = [F.lit(value).alias(name) for name, value in asdict(self).items()]
        lake.overwrite(
            MODEL_TABLE, lake.spark.range(1, numPartitions=1).select(columns)
        )

    def assign(self, features_df: DataFrame) -> DataFrame:
        """Add a ``segment`` column with the 1-based index of the nearest cluster center."""
        point = self._point()
        distances = F.array(
            [
                sum((x - c) ** 2 for x, c in zip(point, center))
                for center in self.centers
            ]
        )
        nearest = F.array_position("distances", F.array_min("distances"))
        return features_df.withColumn("distances", distances).select(
            *features_df.columns, nearest.alias("segment")
        )

    def _point(self) -> list[Column]:
        return [
            (F.expr(feature) - mean) * scale
            for feature, mean, scale in zip(_FEATURES, self.means, self.scales)
        ]


def compute_purchase_features(purchases: DataFrame) -> DataFrame:
    """Compute the purchase count, mean amount and installment share for each account."""
    is_installment = F.col("title").rlike(rf"{SEPARATOR}[0-9]+/[0-9]+\z")
    return purchases.groupBy("account_id").agg(
        F.count("*").alias("purchases"),
        (F.sum("cents") / F.count("*")).alias("mean_cents"),
        (F.count_if(is_installment) / F.count("*")).alias("installment_share"),
    )


def segment_accounts(
    lake: Lake, purchases: DataFrame, num_segments: int = 5
) -> DataFrame:
    """Fit and save a segmentation, and return each account's features and segment."""
    features_df = Scratch(lake.spark).keep(compute_purchase_features(purchases))
    segmentation = Segmentation.fit(features_df, num_segments)
    segmentation.save(lake)
    return segmentation.assign(features_df)
