"""Build statistics API requests and track their response coverage."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.codes import INDUSTRIAL_OCCUPATIONS, STATISTIC_TERRITORIES
from hirescope.functions.json_values import merge_objects
from hirescope.functions.territories import territory_type
from hirescope.operators.sizing import repartition_small_input
from hirescope.plans import code_lists
from hirescope.plans.statistics import with_elements
from hirescope.sources.tables import read_table


@dataclass(frozen=True)
class RequestOptions:
    """Request parameters. Unset options and empty lists are omitted from the request body."""

    territory_type: str | None = None
    activity_type: str = "ROME"
    period_type: str = "TRIMESTRE"
    nomenclature_type: str = "DUREEEMP"
    last_period_only: bool | None = None
    periods: Sequence[str] | Column = ()
    nomenclatures: Sequence[str] | Column = ()
    without_characteristics: bool | None = None


def build_request_grid(
    spark: SparkSession,
    occupations: Sequence[str] = INDUSTRIAL_OCCUPATIONS,
    territories: Sequence[str] = STATISTIC_TERRITORIES,
) -> DataFrame:
    """Return one row per combination of ``code_rome`` and ``code_departement`` to request."""
    occupation_codes = spark.tvf.explode(_to_code_array(occupations)).toDF("code_rome")
    return occupation_codes.withColumn(
        "code_departement", F.explode(_to_code_array(territories))
    )


def with_request_body(grid: DataFrame, options: RequestOptions) -> DataFrame:
    """Add ``type_territoire`` and the JSON request ``body`` to each grid row."""

    def null_if_empty(codes: Sequence[str] | Column) -> Column:
        codes = _to_code_array(codes)
        return F.when(F.size(codes) > 0, codes)

    required_fields = F.struct(
        F.col("type_territoire").alias("codeTypeTerritoire"),
        F.col("code_departement").alias("codeTerritoire"),
        F.lit(options.activity_type).alias("codeTypeActivite"),
        F.col("code_rome").alias("codeActivite"),
        F.lit(options.period_type).alias("codeTypePeriode"),
        F.lit(options.nomenclature_type).alias("codeTypeNomenclature"),
    )
    optional_fields = F.struct(
        F.lit(options.last_period_only).cast("boolean").alias("dernierePeriode"),
        null_if_empty(options.periods).alias("listeCodePeriode"),
        null_if_empty(options.nomenclatures).alias("listeCodeNomenclature"),
        F.lit(options.without_characteristics)
        .cast("boolean")
        .alias("sansCaracteristiques"),
    )
    body = merge_objects(
        F.to_json(required_fields, {"ignoreNullFields": "false"}),
        F.to_json(optional_fields, {"ignoreNullFields": "true"}),
    )
    territory_type_code = territory_type(
        F.col("code_departement"), options.territory_type
    )
    return grid.withColumn("type_territoire", territory_type_code).withColumn(
        "body", body
    )


def compute_request_coverage(
    responses: DataFrame, territories: Sequence[str] = STATISTIC_TERRITORIES
) -> DataFrame:
    """Count the successful, failed and never requested ``territories`` per run and occupation.

    A territory counts as failed only if all its requests failed. ``to_retry`` lists the failed and
    never requested ones. Only expected territories are collected, which bounds the set sizes.
    """
    expected = _to_code_array(sorted(set(territories)))
    territory = F.when(
        F.array_contains(expected, F.col("dept_query")), F.col("dept_query")
    )
    coverage = (
        with_elements(repartition_small_input(responses))
        .groupBy("run_id", "rome_query")
        .agg(
            F.collect_set(territory).alias("asked"),
            F.collect_set(F.when(F.isnotnull("elements"), territory)).alias("answered"),
        )
    )
    return coverage.select(
        "run_id",
        "rome_query",
        F.size("answered").alias("n_answered"),
        (F.size("asked") - F.size("answered")).alias("n_failed"),
        (F.size(expected) - F.size("asked")).alias("n_missing"),
        F.array_join(F.array_except(expected, "answered"), ",").alias("to_retry"),
    )


def _to_code_array(codes: Sequence[str] | Column) -> Column:
    return (
        codes if isinstance(codes, Column) else F.lit(list(codes)).cast("array<string>")
    )


def stat_request_grid(
    spark: SparkSession,
    data_dir: str,
    occupations: Sequence[str] = INDUSTRIAL_OCCUPATIONS,
    territories: Sequence[str] = STATISTIC_TERRITORIES,
    options: RequestOptions | None = None,
) -> DataFrame:
    """Build a statistics run's requests; ``listed`` is true if the API lists both codes.

    Without ``options``, each request covers all listed periods and includes characteristics.
    """
    entries = code_lists.code_list_scan(spark, data_dir)

    def get_listed_codes(list_name: str) -> Column:
        codes = code_lists.get_distinct_codes(entries, list_name)
        return codes.agg(F.sort_array(F.collect_list("code"))).scalar()

    if options is None:
        options = RequestOptions(
            periods=F.col("periods"), without_characteristics=False
        )
    is_listed_occupation = F.array_contains(
        get_listed_codes(code_lists.OCCUPATIONS), F.col("code_rome")
    )
    is_listed_territory = F.array_contains(
        get_listed_codes(code_lists.TERRITORIES), F.col("code_departement")
    )
    grid = build_request_grid(spark, occupations, territories).withColumns(
        {
            "listed": is_listed_occupation & is_listed_territory,
            "periods": get_listed_codes(code_lists.PERIODS),
        }
    )
    return with_request_body(grid, options).drop("periods")


def stat_grid_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the failed and missing requests of each statistics run so they can be retried."""
    return compute_request_coverage(read_table(spark, data_dir, "stat_responses"))
