"""Risk type classification and theme extraction for assessors' free-text narratives."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scopeline.analytics.risks import filter_hotspots
from scopeline.functions.percentages import percent
from scopeline.functions.scoring import HOTSPOT_THRESHOLD
from scopeline.functions.vocabulary import RISK_TYPES, risk_code
from scopeline.functions.words import words
from scopeline.operators.joins import lookup_join
from scopeline.operators.phrases import extract_phrase_mentions, remove_boilerplate
from scopeline.operators.selection import latest_year
from scopeline.scratch import materialize

_WORD_BUCKETS = 2**16

# Minimum number of narratives a phrase must appear in to count as a theme.
_MIN_MENTIONS = 3


def classify_narratives(risks: DataFrame) -> DataFrame:
    """Predict the taxonomy code of each risk that has a narrative, using its full text.

    Naive Bayes is trained on the risks whose type exactly matches a code. Term frequencies
    are binary, so a few very long narratives do not dominate the model.
    """
    label = F.when(F.col("risk_type").isin(*RISK_TYPES), F.col("risk_type"))
    split = F.when(label.isNull(), "unlabelled").when(
        F.col("reporting_year") == latest_year(risks), "test"
    )
    dataset = risks.filter(F.col("narrative") != "").select(
        "risk_id",
        split.otherwise("train").alias("split"),
        label.alias("label"),
        words("narrative").alias("words"),
    )
    train_df = dataset.filter(F.col("split") == "train")
    codes = sorted(train_df.agg(F.collect_set("label")).first()[0])
    if not codes:
        return dataset.drop("words").withColumn(
            "predicted_type", F.lit(None).cast("string")
        )
    stages = [
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=_WORD_BUCKETS,
            binary=True,
        ),
        NaiveBayes(labelCol="code_no", smoothing=0.1),
    ]
    model = Pipeline(stages=stages).fit(
        train_df.withColumn(
            "code_no", F.array_position(F.lit(codes), F.col("label")) - 1
        )
    )
    predicted = F.get(F.lit(codes), F.col("prediction").cast("int"))
    return model.transform(dataset).select(
        "risk_id", "split", "label", predicted.alias("predicted_type")
    )


def theme_mentions(risks: DataFrame) -> DataFrame:
    """Return one row per ``risk_id`` and ``theme`` mentioned in its narrative.

    A theme is any recurring phrase that is not boilerplate. ``risk_code`` is the risk type it appears
    under most often, and ``risk_codes`` is the number of distinct risk types it appears under.
    """
    phrases = remove_boilerplate(
        materialize(extract_phrase_mentions(risks, "risk_id", "narrative")), "risk_id"
    )
    codes = risks.select("risk_id", risk_code().alias("risk_code"))
    mentions = materialize(
        phrases.select("risk_id", F.col("phrase").alias("theme"))
        .distinct()
        .join(codes, "risk_id")
    )
    top_code = F.max(
        F.when(F.col("risk_code").isNotNull(), F.struct("count", "risk_code"))
    )["risk_code"]
    themes = (
        mentions.groupBy("theme", "risk_code")
        .count()
        .groupBy("theme")
        .agg(
            top_code.alias("risk_code"),
            F.count("risk_code").alias("risk_codes"),
            F.sum("count").alias("mentions"),
        )
        .filter(F.col("mentions") >= _MIN_MENTIONS)
    )
    return lookup_join(mentions.drop("risk_code"), themes.drop("mentions"), ["theme"])


def narrative_themes(risks: DataFrame, threshold: int = HOTSPOT_THRESHOLD) -> DataFrame:
    """Aggregate the themes of hotspot narratives by stage and year.

    ``weight_pct`` is the percentage of that stage and year's hotspot narratives that mention the theme.
    """
    group_cols = ["stage", "reporting_year"]
    hotspots = filter_hotspots(risks, threshold).filter(F.col("narrative") != "")
    totals = hotspots.groupBy(*group_cols).agg(F.count("*").alias("narrated_hotspots"))
    theme_counts = (
        theme_mentions(hotspots)
        .join(hotspots.select("risk_id", *group_cols), "risk_id")
        .groupBy("theme", "risk_code", "risk_codes", *group_cols)
        .agg(F.count("*").alias("hotspots"))
    )
    weight = percent("hotspots", "narrated_hotspots").alias("weight_pct")
    return lookup_join(theme_counts, totals, group_cols).select(
        *theme_counts.columns, "narrated_hotspots", weight
    )
