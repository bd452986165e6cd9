"""Forecast which company risk cells will be hotspots next year."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scopeline.analytics.risks import COMPANY_CELL_KEY, with_inherent_score
from scopeline.functions.columns import all_not_null
from scopeline.functions.scoring import HOTSPOT_THRESHOLD
from scopeline.operators.selection import latest_year
from scopeline.scratch import materialize

_FEATURES = ["inherent_score", "usual_score", "hot_share", "years_seen"]


def forecast_hotspots(
    risks: DataFrame, threshold: int = HOTSPOT_THRESHOLD
) -> DataFrame:
    """Return each cell-year with the probability that the cell is a hotspot in the following year.

    Fits a logistic regression on the cell's score and its history up to that year.
    """
    score = F.col("inherent_score")
    year = F.col("reporting_year")
    cell_window = Window.partitionBy(*COMPANY_CELL_KEY).orderBy(year)
    next_score = F.when(
        F.lead(year).over(cell_window) - 1 == year, F.lead(score).over(cell_window)
    )
    cells = materialize(
        with_inherent_score(risks)
        .filter(all_not_null("ticker", "inherent_score"))
        .groupBy(*COMPANY_CELL_KEY, year)
        .agg(F.max(score).alias("inherent_score"))
        .withColumns(
            {
                "hot_next_year": next_score >= threshold,
                "usual_score": F.rint(F.avg(score).over(cell_window)),
                "hot_share": F.avg((score >= threshold).cast("int")).over(cell_window),
                "years_seen": F.count("*").over(cell_window),
            }
        )
    )
    split = F.when(F.col("hot_next_year").isNull(), "forecast").when(
        year + 1 == latest_year(cells), "test"
    )
    dataset = cells.withColumn("split", split.otherwise("train"))

    # The features have low cardinality, so train on distinct rows weighted by count rather than on every cell.
    train_df = materialize(
        dataset.filter(F.col("split") == "train")
        .groupBy(*_FEATURES, F.col("hot_next_year").cast("double").alias("label"))
        .agg(F.count("*").alias("cells"))
    )
    if train_df.isEmpty():
        probability = F.lit(None).cast("double")
    else:
        stages = [
            VectorAssembler(inputCols=_FEATURES, outputCol="features"),
            LogisticRegression(
                family="binomial", weightCol="cells", regParam=1e-3, tol=1e-4
            ),
        ]
        dataset = Pipeline(stages=stages).fit(train_df).transform(dataset)
        probability = vector_to_array(F.col("probability"))[1]
    return dataset.select(
        *COMPANY_CELL_KEY,
        year,
        score,
        "hot_next_year",
        "split",
        probability.alias("probability")
    )
