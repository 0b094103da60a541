"""Quote conversion model: learn from decided quotes, score later ones.

A Spark ML pipeline (distributed training, no driver-side data): categorical
columns are indexed and one-hot encoded, numeric gaps are imputed with
training medians, and a regularised logistic regression gives a conversion
probability. Training uses decided quotes before a cut-off time; scoring
applies to decided quotes from the cut-off on, so the score can be checked
against what actually happened.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.plans.quotes import broker_key
from quayside.session import work_dir
from quayside.sources.tables import read_table

CUTOFF = "2024-03-08 00:00:00"
CATEGORICAL = ["product", "postcode_area", "broker_key", "make"]
NUMERIC = ["driver_age", "log_premium", "n_addons", "vehicle_year", "has_vehicle", "quote_hour"]


def quote_features(quotes: DataFrame) -> DataFrame:
    """Model inputs per quote; the label and quote id are carried alongside, never used as features."""
    return quotes.select(
        "quote_id", "quoted_at", F.col("converted").cast("double").alias("label"),
        F.coalesce("product", F.lit("?")).alias("product"),
        F.coalesce("postcode_area", F.lit("?")).alias("postcode_area"),
        F.coalesce(broker_key(F.col("broker")), F.lit("?")).alias("broker_key"),
        F.coalesce(F.col("vehicle.make"), F.lit("?")).alias("make"),
        F.col("driver_age").cast("double").alias("driver_age"),
        F.log1p(F.greatest(F.col("annual_premium"), F.lit(0.0))).alias("log_premium"),
        F.greatest(F.size("addons"), F.lit(0)).cast("double").alias("n_addons"),
        F.col("vehicle.year").cast("double").alias("vehicle_year"),
        F.col("vehicle").isNotNull().cast("double").alias("has_vehicle"),
        F.hour("quoted_at").cast("double").alias("quote_hour"))


def conversion_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                            outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep")
    imputer = Imputer(inputCols=NUMERIC, outputCols=[f"{c}_im" for c in NUMERIC], strategy="median")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + [f"{c}_im" for c in NUMERIC],
                                outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01,
                               elasticNetParam=0.0, standardization=True)
    return Pipeline(stages=[*indexers, encoder, imputer, assembler, model])


def score_conversions(quotes: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """``(quote_id, p_convert)`` for decided quotes from ``cutoff`` on, from a model trained before it."""
    features = quote_features(quotes).where(F.col("label").isNotNull())
    cut = F.lit(cutoff).cast("timestamp")
    train = features.where(F.col("quoted_at") < cut)
    scored = features.where(F.col("quoted_at") >= cut)
    # the stored copy has no training summary, which would tie the scoring tasks to this session
    path = work_dir(quotes.sparkSession, "conversion-model")
    conversion_pipeline().fit(train).write().save(path)
    model = PipelineModel.load(path)
    return model.transform(scored).select("quote_id", vector_to_array("probability")[1].alias("p_convert"))


def conversion_model_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion probabilities for recent decided quotes."""
    return score_conversions(read_table(spark, tables_dir, "quote_seed"))
