"""Labour market tension (hiring difficulty) by occupation, territory, sector and month."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.codes import ACCESS_MONTHS
from hirescope.functions.labels import HIGH_TENSION, MODERATE_TENSION, offer_counts
from hirescope.operators.keyed import latest_per_key, top_n_per_key
from hirescope.operators.skew import lookup_join
from hirescope.plans.code_lists import code_list_scan, map_departements_to_regions
from hirescope.plans.statistics import access_duration_months, get_usable_statistics
from hirescope.sources.tables import read_table

TOP_OCCUPATIONS = 5

# Offer count at which a market reaches half of the maximum volume score.
HALF_VOLUME_OFFERS = 10

MARKET_KEY = ("code_rome", "code_departement")

_ROLLUP_LEVELS = {
    "dept_sector": ("code_region", "code_departement", "secteur_activite"),
    "dept": ("code_region", "code_departement"),
    "region_sector": ("code_region", "secteur_activite"),
    "region": ("code_region",),
    "sector": ("secteur_activite",),
    "all": (),
}


def compute_market_tension(
    offers: DataFrame,
    statistics: DataFrame,
    *extra_aggs: Column,
    counts: Sequence[Column] = (),
) -> DataFrame:
    """Compute offer counts, latest access rate and ``tension_index`` per occupation and department.

    A market is tight when employers post many offers and job seekers find work quickly. Each factor
    contributes up to 50 points. Both scales are fixed, so the index is comparable across runs. It
    is null for markets without statistics. ``extra_aggs`` are added to the offer aggregation.
    For pre-aggregated input, pass the ``n_offres`` and ``n_forte`` aggregates as ``counts``.
    """
    markets = (
        _filter_valid_market_keys(offers)
        .groupBy(*MARKET_KEY)
        .agg(*(counts or offer_counts()), *extra_aggs)
    )
    rates = latest_per_key(
        _compute_yearly_rates(statistics, MARKET_KEY), MARKET_KEY, ["annee"]
    )
    log_volume = F.log1p("n_offres")
    volume_score = log_volume / (log_volume + F.log1p(F.lit(HALF_VOLUME_OFFERS)))
    rate_score = F.least(F.greatest(F.col("taux") / 100, F.lit(0.0)), F.lit(1.0))
    tension_index = F.when(F.isnotnull("taux"), 50 * (volume_score + rate_score))
    return markets.join(rates, list(MARKET_KEY), "left").withColumn(
        "tension_index", tension_index
    )


def rank_hard_to_fill_occupations(
    offers: DataFrame, top_n: int = TOP_OCCUPATIONS
) -> DataFrame:
    """Return each department's top occupations by hard-to-fill vacancies (default 1 per offer)."""
    vacancies = F.when(
        F.col("offres_manque_candidats"), F.coalesce("nombre_postes", F.lit(1))
    )
    markets = (
        _filter_valid_market_keys(offers)
        .groupBy(*MARKET_KEY)
        .agg(F.sum(vacancies).alias("postes_forte"), *offer_counts())
        .filter(F.col("n_forte") > 0)
    )
    order_by = [F.desc("postes_forte"), F.desc("n_forte"), "code_rome"]
    return top_n_per_key(
        markets, ["code_departement"], order_by, top_n, "place"
    ).select(
        "code_departement", "place", "code_rome", "postes_forte", "n_forte", "n_offres"
    )


def compute_tension_rollup(offers: DataFrame, regions: DataFrame) -> DataFrame:
    """Roll up offer counts and mean tension to each ``level`` of region, department and sector."""
    base_counts = offers.groupBy("code_departement", "secteur_activite").agg(
        *offer_counts()
    )
    group_cols = _ROLLUP_LEVELS["dept_sector"]

    def label_level(name: str) -> Column:
        grouping_bits = "".join(
            "0" if column in _ROLLUP_LEVELS[name] else "1" for column in group_cols
        )
        return F.when(F.grouping_id() == int(grouping_bits, 2), name)

    n_offres = F.sum("n_offres")
    n_forte = F.sum("n_forte")
    index_total = HIGH_TENSION * n_forte + MODERATE_TENSION * (n_offres - n_forte)
    return (
        base_counts.join(regions, "code_departement", "left")
        .groupingSets(list(_ROLLUP_LEVELS.values()), *group_cols)
        .agg(
            F.coalesce(*map(label_level, _ROLLUP_LEVELS)).alias("level"),
            n_offres.alias("n_offres"),
            n_forte.alias("n_forte"),
            (index_total / n_offres).alias("mean_index"),
        )
        .select("level", *group_cols, "n_offres", "n_forte", "mean_index")
    )


def compute_monthly_tension(offers: DataFrame) -> DataFrame:
    """Count offers per occupation and month.

    Includes the rolling three-month hard-to-fill share and the count from twelve months earlier.
    """
    monthly_counts = (
        offers.filter(F.isnotnull("date_publication") & (F.col("code_rome") != ""))
        .groupBy("code_rome", F.trunc("date_publication", "month").alias("mois"))
        .agg(*offer_counts())
    )
    month_window = Window.partitionBy("code_rome").orderBy(
        F.year("mois") * 12 + F.month("mois")
    )
    rolling_window = month_window.rangeBetween(-2, 0)
    prev_year_window = month_window.rangeBetween(-12, -12)
    return monthly_counts.withColumns(
        {
            "share_3m": F.sum("n_forte").over(rolling_window)
            / F.sum("n_offres").over(rolling_window),
            "n_offres_year_before": F.zeroifnull(
                F.sum("n_offres").over(prev_year_window)
            ),
        }
    )


def with_prior_access_rate(offers: DataFrame, statistics: DataFrame) -> DataFrame:
    """As-of join each offer to its occupation's latest rate from before the publication year.

    Adds ``taux``, ``annee`` and ``level``. ``level`` is 'dept' if the offer's department has a
    rate, falling back to 'national' and then 'none'.
    """
    publication_year = F.year("date_publication")
    enriched = offers
    for level, join_keys in (("dept", MARKET_KEY), ("national", ["code_rome"])):
        next_rate_year = F.lead("annee").over(
            Window.partitionBy(*join_keys).orderBy("annee")
        )
        rate = F.struct(
            F.lit(level).alias("level"), "annee", "taux", next_rate_year.alias("next")
        )
        rates = _compute_yearly_rates(statistics, join_keys).select(
            *join_keys, rate.alias(level)
        )
        is_earlier = F.col(f"{level}.annee") < publication_year
        is_latest = publication_year <= F.coalesce(f"{level}.next", publication_year)
        enriched = lookup_join(
            enriched,
            rates,
            join_keys,
            condition=is_earlier & is_latest,
            skewed_like=offers,
        )
    selected_rate = F.coalesce("dept", "national")
    return enriched.select(
        *offers.columns,
        F.coalesce(selected_rate["level"], F.lit("none")).alias("level"),
        selected_rate["annee"].alias("annee"),
        selected_rate["taux"].alias("taux"),
    )


def _filter_valid_market_keys(offers: DataFrame) -> DataFrame:
    return offers.filter((F.col("code_rome") != "") & (F.col("code_departement") != ""))


def _compute_yearly_rates(statistics: DataFrame, keys: Sequence[str]) -> DataFrame:
    default_duration_stats = get_usable_statistics(
        statistics.filter(access_duration_months() == ACCESS_MONTHS)
    )
    return default_duration_stats.groupBy(*keys, "annee").agg(
        F.avg("taux_acces_emploi").alias("taux")
    )


def tension_top_occupations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five occupations with the most hard-to-fill vacancies in each department."""
    return rank_hard_to_fill_occupations(read_table(spark, data_dir, "offres"))


def tension_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offer counts and mean tension with subtotals for dashboard drill-down."""
    regions = map_departements_to_regions(code_list_scan(spark, data_dir))
    return compute_tension_rollup(read_table(spark, data_dir, "offres"), regions)


def tension_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly trend in hiring difficulty for each occupation."""
    return compute_monthly_tension(read_table(spark, data_dir, "offres"))


def offer_access_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the access-to-employment rate as of each offer's publication."""
    statistics = read_table(spark, data_dir, "raw_stat_acces_emploi")
    enriched = with_prior_access_rate(read_table(spark, data_dir, "offres"), statistics)
    return enriched.select("id", "level", "annee", "taux")
