"""Annual salary estimation for job board offers with no stated salary."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.learning.features import (
    hash_terms,
    published_before,
    build_count_vectorizer,
    value_terms,
    word_terms,
)
from hirescope.operators.reuse import materialize
from hirescope.plans.salaries import with_yearly_pay
from hirescope.sources.tables import read_table
from hirescope.sources.warehouse import Warehouse

DEFAULT_TRAINING_END = date(2025, 11, 1)

_CATEGORICAL_COLUMNS = (
    "type_contrat",
    "experience_libelle",
    "qualification_libelle",
    "code_departement",
)

_MAX_ITERATIONS = 30

# Salaries parsed from free text contain outliers, so labels are clipped to these quantiles.
_PLAUSIBLE_QUANTILES = [0.01, 0.99]


def estimate_salary(train_df: DataFrame, offers: DataFrame) -> DataFrame:
    """Add an annual salary ``estimate`` to ``offers``, or null if ``train_df`` is empty.

    ``train_df`` requires ``terms`` and the ``stated`` salary. Terms affect salary multiplicatively,
    so the regression is fitted on log salary, which also keeps every estimate positive.
    """
    log_salary = F.log(F.greatest("stated", F.lit(1.0)))
    bounds = F.percentile_approx(log_salary, _PLAUSIBLE_QUANTILES)
    n_examples, bounds = train_df.agg(F.count("*"), bounds).first()
    if not n_examples:
        return offers.withColumn("estimate", F.lit(None).cast("double"))
    low, high = bounds
    if low == high:
        return offers.withColumn("estimate", F.exp(F.lit(low)))
    labelled = train_df.withColumn(
        "label", F.least(F.greatest(log_salary, F.lit(low)), F.lit(high))
    )
    regression = LinearRegression(
        regParam=1 / n_examples,
        standardization=False,
        solver="l-bfgs",
        maxIter=_MAX_ITERATIONS,
    )
    predictions = (
        Pipeline(stages=[build_count_vectorizer(), regression])
        .fit(labelled)
        .transform(offers)
    )
    return predictions.select(
        *offers.columns, F.round(F.exp("prediction"), 2).alias("estimate")
    )


def salary_estimate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_end: date = DEFAULT_TRAINING_END,
) -> DataFrame:
    """Train on board offers with a stated salary before ``training_end`` and predict the rest."""
    stated_salary = F.col("salaire_min")
    offers = materialize(
        with_yearly_pay(read_table(spark, data_dir, "board_offres")).select(
            "id",
            hash_terms(value_terms(*_CATEGORICAL_COLUMNS), word_terms("titre")),
            stated_salary.alias("stated"),
            (stated_salary.isNotNull() & published_before(training_end)).alias(
                "is_example"
            ),
        )
    )
    predictions = estimate_salary(
        offers.filter("is_example"), offers.filter("not is_example")
    )
    abs_error = F.abs(F.col("estimate") - F.col("stated"))
    metrics = predictions.agg(
        F.count(abs_error).alias("n_held_out"), F.avg(abs_error).alias("mean_error")
    )
    Warehouse(spark, output_dir).report("salary_estimate", **metrics.first().asDict())
    return predictions.select("id", "stated", "estimate")
