"""Skill extraction with a caller-supplied pretrained model. No model is bundled.

Inference is the expensive step, and descriptions often repeat the same sentences. Passages are
therefore deduplicated before inference, and the predictions are joined back to the offers.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.functions.text import clean_text, normalize_text
from hirescope.jobs.marts import export_skill_links
from hirescope.operators.reuse import materialize
from hirescope.operators.skew import lookup_join
from hirescope.sources.tables import read_table
from hirescope.sources.warehouse import Warehouse

# Maps a batch of passages to the (skill label, confidence) pairs found in each passage.
Recogniser = Callable[[list[str]], Sequence[Sequence[tuple[str, float]]]]

DEFAULT_PASSAGE_WORDS = 200

_PREDICTIONS_TYPE = pa.list_(pa.struct({"label": pa.string(), "score": pa.float64()}))


def extract_skill_links(
    offers: DataFrame,
    dictionary: DataFrame,
    load_model: Callable[[], Recogniser],
    passage_words: int = DEFAULT_PASSAGE_WORDS,
) -> DataFrame:
    """Return one link per offer and recognised skill, with its highest confidence score.

    ``load_model`` is called once per task. The skill code is looked up in ``dictionary`` by
    normalized label, and falls back to that label if there is no match.
    """

    @F.arrow_udf("array<struct<label: string, score: double>>")
    def predict_skills(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model()
        for batch in batches:
            yield pa.array(model(batch.to_pylist()), _PREDICTIONS_TYPE)

    passages = materialize(_split_passages(offers, passage_words))
    distinct_passages = passages.select("passage").distinct()
    predictions = distinct_passages.select(
        "passage", F.inline(predict_skills("passage"))
    )
    predictions = materialize(
        predictions.withColumn("label", normalize_text("label"))
    ).filter(F.col("label") != "")
    skill_codes = dictionary.select(
        normalize_text("libelle").alias("label"), "code_competence"
    )
    predictions_with_codes = lookup_join(predictions, skill_codes, ["label"])
    return (
        lookup_join(passages, predictions_with_codes, ["passage"], "inner")
        .groupBy(
            "offre_id", F.coalesce("code_competence", "label").alias("code_competence")
        )
        .agg(F.max("score").alias("score_confiance"))
    )


def _split_passages(offers: DataFrame, max_words: int) -> DataFrame:
    """Split descriptions into sentences, chunking long sentences with 50% overlap."""
    sentence = F.explode(F.split(clean_text("description"), "(?<=[.!?]) ")).alias(
        "sentence"
    )
    stride = (max_words + 1) // 2
    last_start = F.greatest(F.size("words") - max_words + stride, F.lit(1))
    passage = F.array_join(F.slice("words", "start", max_words), " ")
    return (
        offers.select(F.col("id").alias("offre_id"), sentence)
        .withColumn("words", F.split("sentence", " "))
        .withColumn("start", F.explode(F.sequence(F.lit(1), last_start, F.lit(stride))))
        .select("offre_id", passage.alias("passage"))
    )


def extract_skills_with_model(
    spark: SparkSession,
    data_dir: str,
    load_model: Callable[[], Recogniser],
    method: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Run a model over the stored offers and export its skill links, tagged with ``method``."""
    dictionary = read_table(spark, data_dir, "competences_referentiel")
    links = extract_skill_links(
        read_table(spark, data_dir, "offres"), dictionary, load_model
    )
    tagged_links = links.withColumn("methode_extraction", F.lit(method))
    return export_skill_links(
        Warehouse(spark, output_dir), f"{method}_skill_links", tagged_links
    )
