"""Delay models: flight delay classification and airport clustering."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.functions.flights import count_flagged
from flightmart.functions.numbers import all_not_null
from flightmart.functions.weather import is_adverse
from flightmart.operators.kmeans import k_means
from flightmart.operators.rows import alias_columns
from flightmart.sources.scratch import ScratchDir

# All features are known before departure. Each numeric feature is standardized with a fixed (center, scale)
# pair; nulls are imputed with the center.
_CATEGORICAL_FEATURES = (
    "airline_code",
    "origin_airport_code",
    "dest_airport_code",
    "time_block",
    "weather_category_id",
)
_NUMERIC_FEATURE_SCALING = {
    "dep_hour": (13, 5),
    "crs_elapsed_time": (140, 70),
    "distance": (800, 600),
    "temperature_c": (20, 10),
    "precipitation_mm": (0, 2),
    "windspeed_kmh": (12, 8),
}
_MAX_Z_SCORE = 4.0
_HASH_BUCKETS = 2**14
# L2 regularization strength relative to the summed log loss. Shrinks rarely seen airports towards the mean.
_PRIOR_STRENGTH = 20.0
# Each iteration scans the full training set, and more iterations do not improve ranking on held-out flights.
_MAX_ITERATIONS = 20


def score_delay_risk(
    facts: DataFrame, model_dir: str, cutoff: date = date(2023, 1, 1)
) -> DataFrame:
    """Train on labelled facts before the cutoff and predict ``delay_probability`` for the remaining labelled facts.

    The model is a logistic regression on hashed features, so null and unseen values need no special handling. It
    is saved to ``model_dir`` and reloaded for scoring. If the training set has only one class, no model is
    fitted and that class is the prediction; if the training set is empty, the prediction is 0.5.
    """
    labelled_df = facts.where(all_not_null("flight_date", "is_delayed"))
    train_df = labelled_df.where(F.col("flight_date") < cutoff)
    test_df = labelled_df.where(F.col("flight_date") >= cutoff)
    train_count, delayed_count = train_df.agg(
        F.count("*"), count_flagged("is_delayed")
    ).first()
    if delayed_count in (0, train_count):
        probability = F.lit(delayed_count / train_count if train_count else 0.5)
    else:
        regression = LogisticRegression(
            labelCol="is_delayed",
            regParam=_PRIOR_STRENGTH / train_count,
            standardization=False,
            maxIter=_MAX_ITERATIONS,
        )
        regression.fit(_with_features(train_df)).save(model_dir)
        test_df = LogisticRegressionModel.load(model_dir).transform(
            _with_features(test_df)
        )
        probability = vector_to_array(F.col("probability"))[1]
    return test_df.select(
        "flight_id", "is_delayed", probability.alias("delay_probability")
    )


def cluster_airports(facts: DataFrame, scratch: ScratchDir, k: int = 4) -> DataFrame:
    """Cluster origins by their shares of delayed, cancelled and adverse-weather flights, with equal weights."""
    counts = {
        "delayed_share": count_flagged("is_delayed"),
        "cancelled_share": count_flagged("cancelled"),
        "adverse_share": F.count_if(is_adverse(F.col("weather_category_id"))),
    }
    shares = {name: count / F.count("*") for name, count in counts.items()}
    by_origin = facts.where("origin_airport_code is not null").groupBy(
        "origin_airport_code"
    )
    return k_means(
        scratch.keep(
            by_origin.agg(F.count("*").alias("flights"), *alias_columns(shares))
        ),
        list(shares),
        k,
    )


def _with_features(facts: DataFrame) -> DataFrame:
    feature_cols = {name: F.col(name).cast("string") for name in _CATEGORICAL_FEATURES}
    feature_cols["weekday"] = F.weekday("flight_date").cast("string")
    for name, (center, scale) in _NUMERIC_FEATURE_SCALING.items():
        z_score = F.zeroifnull((F.col(name).cast("double") - center) / scale)
        feature_cols[name] = F.least(
            F.greatest(z_score, F.lit(-_MAX_Z_SCORE)), F.lit(_MAX_Z_SCORE)
        )
    hasher = FeatureHasher(
        inputCols=list(feature_cols), outputCol="features", numFeatures=_HASH_BUCKETS
    )
    return hasher.transform(
        facts.select("flight_id", "is_delayed", *alias_columns(feature_cols))
    )
