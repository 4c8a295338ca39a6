"""Binary classifier that predicts whether an offer will be short of applicants."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.learning.features import (
    hash_terms,
    published_before,
    round_score,
    build_count_vectorizer,
    value_terms,
    word_terms,
)
from hirescope.operators.reuse import materialize
from hirescope.operators.sizing import repartition_small_input
from hirescope.sources.tables import read_table
from hirescope.sources.warehouse import Warehouse
from hirescope.storage import folders

DEFAULT_TRAINING_END = date(2026, 1, 1)

_CATEGORICAL_COLUMNS = (
    "code_rome",
    "code_departement",
    "secteur_activite",
    "type_contrat",
    "experience_exige",
    "experience_libelle",
)

# Few terms are predictive, so the model uses L1 regularization. As is conventional, the strength
# is divided by the square root of the number of training examples.
_REG_PARAM = 0.8
_MAX_ITERATIONS = 20


def score_offers(train_df: DataFrame, offers: DataFrame) -> DataFrame:
    """Add the ``probability`` of being hard to fill, using logistic regression on ``terms``.

    ``train_df`` requires ``terms`` and the ``actual`` label. If it is empty, all offers score 0.5.
    """
    n_examples = train_df.count()
    if not n_examples:
        return offers.withColumn("probability", F.lit(0.5))
    regression = LogisticRegression(
        regParam=_REG_PARAM / n_examples**0.5,
        elasticNetParam=1.0,
        maxIter=_MAX_ITERATIONS,
    )
    labelled = train_df.withColumn("label", F.col("actual").cast("double"))
    vectorizer = build_count_vectorizer().fit(labelled)
    # A fitted model references its session, which cannot be serialized to executors once it has
    # observed a write. Saving and reloading the model drops that reference.
    model_path = f"{folders.create_temporary_folder(train_df.sparkSession)}/model"
    regression.fit(vectorizer.transform(labelled)).save(model_path)
    predictions = LogisticRegressionModel.load(model_path).transform(
        vectorizer.transform(offers)
    )
    # Use 1 - P(negative): a model trained only on negatives has no entry for the positive class.
    probability = round_score(1 - vector_to_array(F.col("probability"))[0])
    return predictions.select(*offers.columns, probability.alias("probability"))


def evaluate_holdout(predictions: DataFrame) -> dict[str, float | None]:
    """Compute ROC AUC and calibration metrics for ``probability`` on the labelled offers."""
    labelled = predictions.filter(F.isnotnull("actual")).withColumn(
        "label", F.col("actual").cast("double")
    )
    metrics = labelled.agg(
        F.count("*").alias("n_held_out"),
        F.avg("probability").alias("mean_probability"),
        F.avg("label").alias("share_hard"),
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    return metrics.asDict() | {
        "roc_area": evaluator.evaluate(labelled) if metrics[0] else None
    }


def tension_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_end: date = DEFAULT_TRAINING_END,
) -> DataFrame:
    """Train on labelled offers before ``training_end`` and score all other offers."""
    label = F.col("offres_manque_candidats")
    offers = materialize(
        repartition_small_input(read_table(spark, data_dir, "offres")).select(
            "id",
            hash_terms(value_terms(*_CATEGORICAL_COLUMNS), word_terms("description")),
            label.alias("actual"),
            (label.isNotNull() & published_before(training_end)).alias("is_example"),
        )
    )
    predictions = score_offers(
        offers.filter("is_example"), offers.filter("not is_example")
    )
    predictions = materialize(predictions.select("id", "probability", "actual"))
    Warehouse(spark, output_dir).report(
        "tension_classifier", **evaluate_holdout(predictions)
    )
    return predictions
