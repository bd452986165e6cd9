"""Year-over-year emissions trends.

Rows are first aggregated by company, scope and year. The data contract allows sixteen years,
so each time series has at most sixteen rows, regardless of how many sites the company reports.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scopeline.functions.columns import all_not_null, explode_rows
from scopeline.functions.emissions import AMOUNT, valid_scope, valid_year
from scopeline.functions.percentages import percent_change
from scopeline.functions.periods import previous_year_value
from scopeline.operators.selection import latest_year

SERIES_KEY = ("ticker", "scope")
MIN_SERIES_YEARS = 3


def _filter_valid_emissions(emissions: DataFrame) -> DataFrame:
    return emissions.filter(F.col("ticker").isNotNull() & valid_scope() & valid_year())


def yearly_series(emissions: DataFrame) -> DataFrame:
    """Sum ``co2e`` per ticker, scope and year, excluding null tickers and data contract violations."""
    return (
        _filter_valid_emissions(emissions)
        .groupBy(*SERIES_KEY, "reporting_year")
        .agg(F.sum(AMOUNT).alias("co2e"))
    )


def emissions_trend(emissions: DataFrame) -> DataFrame:
    """Compare each year's emissions with the previous calendar year and the first year of the series."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("reporting_year")
    prior_co2e = previous_year_value("co2e", *SERIES_KEY)
    return yearly_series(emissions).withColumns(
        {
            "prior_co2e": prior_co2e,
            "change_pct": percent_change("co2e", prior_co2e),
            "base_year": F.first("reporting_year").over(series_window),
            "base_change_pct": percent_change(
                "co2e", F.first("co2e").over(series_window)
            ),
        }
    )


def emission_outliers(emissions: DataFrame, factor: float = 5.0) -> DataFrame:
    """Find yearly totals more than ``factor`` times above or below the series median, such as unit errors."""
    series_window = Window.partitionBy(*SERIES_KEY)
    ratio = F.col("ratio")
    return (
        yearly_series(emissions)
        .filter(F.col("co2e") > 0)
        .withColumns(
            {
                "median_co2e": F.median("co2e").over(series_window),
                "years": F.count("*").over(series_window),
            }
        )
        .withColumn("ratio", F.try_divide("co2e", "median_co2e"))
        .withColumn(
            "direction", F.when(ratio > factor, "high").when(ratio < 1 / factor, "low")
        )
        .filter((F.col("years") >= MIN_SERIES_YEARS) & F.col("direction").isNotNull())
        .drop("years")
    )


def emissions_trajectory_fit(
    emissions: DataFrame, target_year: int = 2030
) -> DataFrame:
    """Fit a log-linear trend per series and return its annual growth factor and ``target_year`` projection."""
    log_co2e = F.log("co2e")
    year_offset = F.col("reporting_year") - target_year
    return (
        yearly_series(emissions)
        .filter(F.col("co2e") > 0)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("years"),
            F.max("reporting_year").alias("last_year"),
            F.exp(F.regr_slope(log_co2e, year_offset)).alias("yearly_factor"),
            F.exp(F.regr_intercept(log_co2e, year_offset)).alias(f"co2e_{target_year}"),
        )
        .filter(F.col("years") >= MIN_SERIES_YEARS)
    )


def footprint_change_bridge(emissions: DataFrame) -> DataFrame:
    """Decompose the year-over-year change into like-for-like change and company entries and exits."""
    year = F.col("reporting_year")
    co2e = F.col(AMOUNT)
    null_amount = F.lit(None).cast("double")
    # Emit each row again as the next year's prior amount, so one aggregation pairs consecutive years.
    year_rows = [
        {"reporting_year": year, "now": co2e, "prior": null_amount},
        {"reporting_year": year + 1, "now": null_amount, "prior": co2e},
    ]
    year_pairs = (
        _filter_valid_emissions(emissions)
        .select(*SERIES_KEY, explode_rows(year_rows))
        .groupBy(*SERIES_KEY, "reporting_year")
        .agg(F.sum("now").alias("now"), F.sum("prior").alias("prior"))
    )
    is_continuing = all_not_null("now", "prior")

    def sum_if(column_name: str, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(column_name))), F.lit(0.0))

    return (
        year_pairs.groupBy("scope", "reporting_year")
        .agg(
            F.count_if(is_continuing).alias("continuing"),
            sum_if("prior", is_continuing).alias("continuing_prior"),
            sum_if("now", is_continuing).alias("continuing_now"),
            sum_if("now", ~is_continuing).alias("entered"),
            sum_if("prior", ~is_continuing).alias("exited"),
            (F.least(F.count("now"), F.count("prior")) > 0).alias("has_both_years"),
        )
        .filter("has_both_years")
        .drop("has_both_years")
        .withColumn(
            "like_for_like_pct", percent_change("continuing_now", "continuing_prior")
        )
    )


def target_cohort_progress(
    company: DataFrame, emissions: DataFrame, num_years: int = 5
) -> DataFrame:
    """Compare emission reductions over the last ``num_years`` years with and without a validated climate target."""
    end_year = latest_year(emissions)
    is_end_year = F.col("reporting_year") == end_year
    is_start_year = F.col("reporting_year") == F.try_subtract(
        end_year, F.lit(num_years - 1)
    )
    start_end_totals = (
        emissions.filter(valid_scope() & (is_start_year | is_end_year))
        .withColumn("at_end", is_end_year)
        .groupBy(*SERIES_KEY)
        .agg(
            F.sum(F.when(~F.col("at_end"), F.col(AMOUNT))).alias("start"),
            F.sum(F.when(F.col("at_end"), F.col(AMOUNT))).alias("end"),
        )
        .filter(all_not_null("start", "end"))
    )
    cohorts = company.select(
        "ticker", F.col("sbti_validated").eqNullSafe(1).alias("validated")
    )
    return (
        start_end_totals.join(cohorts, "ticker")
        .groupBy("validated", "scope")
        .agg(
            F.count("*").alias("companies"),
            F.count_if(F.col("end") < F.col("start")).alias("reducers"),
            F.sum("start").alias("start_co2e"),
            F.sum("end").alias("end_co2e"),
        )
        .withColumn("change_pct", percent_change("end_co2e", "start_co2e"))
    )
