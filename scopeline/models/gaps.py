"""Imputation of missing Scope 3 emissions and residual risk scores."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scopeline.functions.columns import all_not_null
from scopeline.functions.emissions import scope_columns, valid_year
from scopeline.functions.scoring import inherent_score
from scopeline.functions.vocabulary import normalize_text, risk_code
from scopeline.operators.joins import lookup_join
from scopeline.operators.selection import latest_year
from scopeline.scratch import materialize
from scopeline.tables import COMPANY_YEAR

_COMPANY_CATEGORIES = ["naics_code", "hq_state", "sbti_validated", "public_listed"]
_CATEGORY_BUCKETS = 512
_LARGEST_LOGARITHM = 700.0

# Prior strength: at this much total inherent risk, a group's own residual ratio and the prior have equal weight.
_PRIOR_POINTS = 30.0


def estimate_scope3(emissions: DataFrame, company: DataFrame) -> DataFrame:
    """Estimate Scope 3 for every company-year that reports positive Scope 1 and 2 emissions.

    A linear model, fitted in one pass, predicts the log ratio of Scope 3 to operational
    (Scope 1 and 2) emissions from those emissions, the year and the company's size and categories.
    """
    company_years = materialize(
        emissions.filter(valid_year())
        .groupBy(*COMPANY_YEAR)
        .agg(*scope_columns())
        .filter((F.col("scope1") > 0) & (F.col("scope2") > 0))
        .join(
            company.select(
                "ticker", "revenue_usd_bn", "employees", *_COMPANY_CATEGORIES
            ),
            "ticker",
        )
    )
    log_operational = F.log(F.col("scope1") + F.col("scope2"))
    numeric_features = {
        "log_scope1": F.log("scope1"),
        "log_scope2": F.log("scope2"),
        "year": F.col("reporting_year"),
    }
    for size_col in ("revenue_usd_bn", "employees"):
        numeric_features[f"log_{size_col}"] = F.coalesce(F.log(size_col), F.lit(0.0))
        numeric_features[f"lacks_{size_col}"] = F.log(size_col).isNull()
    split = F.when(
        F.col("reporting_year") == latest_year(company_years), "test"
    ).otherwise("train")
    dataset = company_years.withColumns(
        {
            **numeric_features,
            "split": F.when(F.col("scope3") > 0, split).otherwise("gap"),
        }
    )

    train_df = dataset.filter(F.col("split") == "train").withColumn(
        "label", F.log("scope3") - log_operational
    )
    if train_df.isEmpty():
        estimate = F.lit(None).cast("double")
    else:
        stages = [
            FeatureHasher(
                inputCols=_COMPANY_CATEGORIES,
                categoricalCols=_COMPANY_CATEGORIES,
                numFeatures=_CATEGORY_BUCKETS,
                outputCol="categories",
            ),
            VectorAssembler(
                inputCols=[*numeric_features, "categories"], outputCol="features"
            ),
            LinearRegression(regParam=1e-4),
        ]
        dataset = Pipeline(stages=stages).fit(train_df).transform(dataset)
        log_estimate = F.col("prediction") + log_operational
        estimate = F.exp(
            F.greatest(
                F.least(log_estimate, F.lit(_LARGEST_LOGARITHM)),
                F.lit(-_LARGEST_LOGARITHM),
            )
        )
    reported = F.col("scope3").alias("reported_scope3")
    return dataset.select(
        *COMPANY_YEAR, "split", reported, estimate.alias("estimated_scope3")
    )


def estimate_residual_scores(risks: DataFrame) -> DataFrame:
    """Estimate the residual score (after controls) of every rated risk.

    The ratio of residual to inherent score is estimated per stage and risk type. A pair with
    little history is shrunk towards its stage's ratio, and a stage towards the overall ratio.
    Unseen pairs and stages fall back in the same order.
    """
    split = F.when(F.col("reporting_year") == latest_year(risks), "test").otherwise(
        "train"
    )
    dataset = risks.filter(all_not_null("likelihood", "impact")).select(
        "risk_id",
        F.when(F.col("residual_score").isNull(), "gap").otherwise(split).alias("split"),
        inherent_score().alias("inherent_score"),
        "residual_score",
        normalize_text("stage").alias("stage"),
        F.coalesce(risk_code(), F.lit("")).alias("code"),
        F.greatest(
            F.col("likelihood").cast("double") * F.col("impact"), F.lit(0.0)
        ).alias("exposure"),
    )
    sums = [F.sum(name).alias(name) for name in ("exposure", "residual_score")]
    pair_totals = materialize(
        dataset.filter(F.col("split") == "train").groupBy("stage", "code").agg(*sums)
    )

    def shrink_towards(prior: Column) -> Column:
        return (F.col("residual_score") + prior * _PRIOR_POINTS) / (
            F.col("exposure") + _PRIOR_POINTS
        )

    overall_ratio = pair_totals.agg(
        F.sum("residual_score") / F.greatest(F.sum("exposure"), F.lit(1.0))
    ).scalar()
    stage_ratios = (
        pair_totals.groupBy("stage")
        .agg(*sums)
        .select("stage", shrink_towards(overall_ratio).alias("stage_share"))
    )
    ratio = shrink_towards(F.col("stage_share")).alias("share")
    pair_ratios = lookup_join(pair_totals, stage_ratios, ["stage"]).select(
        "stage", "code", ratio
    )
    estimate = F.col("exposure") * F.coalesce("share", "stage_share", overall_ratio)
    return lookup_join(
        lookup_join(dataset, pair_ratios, ["stage", "code"], "left"),
        stage_ratios,
        ["stage"],
        "left",
    ).select(
        "risk_id",
        "split",
        "inherent_score",
        "residual_score",
        F.when(estimate < 0, 0.0).otherwise(estimate).alias("estimated_residual"),
    )
