"""Models trained on catalog prices: price tiers and price prediction from item text."""

import logging
import math
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.frames import cached, collect_small, create_local_df
from itemflow.functions.text import words
from itemflow.operators.tiers import Tier, assign_tiers, fit_tiers
from itemflow.schemas import DOUBLE, INT, record
from itemflow.sources.inputs import read_input
from itemflow.sources.namespace import Namespace

log = logging.getLogger(__name__)

# Prices outside this range are treated as data errors and excluded from training.
LOWEST_PRICE, HIGHEST_PRICE = 1.0, 10_000.0

TIER_SCHEMA = record(tier=INT, lowest=DOUBLE, highest=DOUBLE, tier_center=DOUBLE)
MAX_TIERS = 1000

# Feature hashing keeps every term and avoids building a vocabulary.
NUM_FEATURES = 2**18

# The L2 penalty shrinks each weight towards zero, as one extra item at the average price would.
RIDGE_PENALTY = 1.0

# Training converges when the relative change in loss is below TOLERANCE, and fails at MAX_ITERATIONS.
TOLERANCE = 1e-4
MAX_ITERATIONS = 1000


def has_plausible_price() -> Column:
    """Return whether an item's price is in the valid range for training."""
    return F.col("price").between(LOWEST_PRICE, HIGHEST_PRICE)


def is_holdout() -> Column:
    """Return whether an item is in the 20% holdout set used for evaluation."""
    return F.col("item_id") % 5 == 0


class PriceTiers:
    """Price tiers fitted on a catalog and persisted for use on new items."""

    def __init__(self, namespace: Namespace):
        self.limits = namespace.table("price_tiers", TIER_SCHEMA)

    def learn(self, items: DataFrame, num_tiers: int = 5) -> None:
        tiers = fit_tiers(items.filter(has_plausible_price()), "price", num_tiers)
        self.limits.replace(create_local_df(items.sparkSession, tiers, TIER_SCHEMA))

    def assign(self, items: DataFrame) -> DataFrame:
        """Add ``tier`` and ``tier_center``."""
        tier_rows = collect_small(self.limits.read(), MAX_TIERS, "tiers")
        return assign_tiers(items, "price", sorted(Tier(*row) for row in tier_rows))


class PriceModel:
    """A persisted ridge regression that predicts log price from name and description terms.

    The ``trainings`` table has one row per training run with its holdout error, and stores the path
    of the active model.
    """

    def __init__(self, namespace: Namespace):
        self._space = namespace
        self.trainings = namespace.table("price_model_trainings")

    def train(self, items: DataFrame) -> float | None:
        """Train and save a model; return its holdout mean absolute error on log price."""
        labeled_items = items.filter(has_plausible_price()).withColumn(
            "log_price", F.ln("price")
        )
        with cached(
            labeled_items.filter(~is_holdout()).select(_distinct_terms(), "log_price")
        ) as training_data:
            model = _fit(training_data)
        model_path = None
        if model is not None:
            model_path = f"{self._space.path('price_models')}/{uuid.uuid4().hex}"
            model.save(model_path)

        abs_error = F.abs(F.ln("predicted_price") - F.col("log_price"))
        evaluation = _predict(model, labeled_items.filter(is_holdout())).agg(
            F.count("*").alias("held_out_rows"),
            F.avg(abs_error).alias("held_out_error"),
        )
        metrics = evaluation.first()
        self.trainings.append(
            create_local_df(items.sparkSession, [metrics], evaluation.schema),
            model=model_path,
        )
        log.info("price model: error %s on %s held-out items", metrics[1], metrics[0])
        return metrics["held_out_error"]

    def predict(self, items: DataFrame) -> DataFrame:
        """Add ``predicted_price`` from the saved model, defaulting to 1 if there was no training data."""
        model_path = self.trainings.properties()["model"]
        return _predict(PipelineModel.load(model_path) if model_path else None, items)


def price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit five price tiers and assign them to catalog items with plausible prices."""
    items = read_input(spark, data_dir, "catalog_items")
    tiers = PriceTiers(Namespace.fresh(spark, "pricing"))
    tiers.learn(items)
    return tiers.assign(items.filter(has_plausible_price()).select("item_id", "price"))


def price_from_name_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog item's actual price and the price predicted from its text."""
    items = read_input(spark, data_dir, "catalog_items")
    model = PriceModel(Namespace.fresh(spark, "pricing"))
    model.train(items)
    held_out = is_holdout().alias("held_out")
    return model.predict(items).select("item_id", "price", held_out, "predicted_price")


def _distinct_terms() -> Column:
    """Return the distinct terms in an item's name and description."""
    return F.array_distinct(words(F.concat_ws(" ", "item_name", "description"))).alias(
        "terms"
    )


def _fit(training_data: DataFrame) -> PipelineModel | None:
    num_rows = training_data.count()
    if num_rows == 0:
        return None
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=NUM_FEATURES
    )
    regression = LinearRegression(
        labelCol="log_price",
        regParam=RIDGE_PENALTY / num_rows,
        standardization=False,
        solver="l-bfgs",
        tol=TOLERANCE,
        maxIter=MAX_ITERATIONS,
    )
    model = Pipeline(stages=[hashing_tf, regression]).fit(training_data)
    if model.stages[-1].summary.totalIterations >= MAX_ITERATIONS:
        raise RuntimeError(
            f"the price model has not converged in {MAX_ITERATIONS} iterations"
        )
    return model


def _predict(model: PipelineModel | None, items: DataFrame) -> DataFrame:
    if model is None:
        return items.withColumn("predicted_price", F.lit(LOWEST_PRICE))
    min_log_price, max_log_price = (
        F.lit(math.log(price)) for price in (LOWEST_PRICE, HIGHEST_PRICE)
    )
    price = F.exp(
        F.greatest(min_log_price, F.least(F.col("prediction"), max_log_price))
    )
    predictions = model.transform(items.select("*", _distinct_terms()))
    return predictions.select(*items.columns, price.alias("predicted_price"))
