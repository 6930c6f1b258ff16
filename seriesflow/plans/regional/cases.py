"""Incidence, growth and wave metrics derived from regional cumulative case counts."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesflow.functions.expressions import first_matching_label, all_not_null
from seriesflow.functions.numbers import per_100k, safe_ratio
from seriesflow.operators.chunks import ChunkedSeries
from seriesflow.operators.joins import lookup
from seriesflow.operators.series import Series
from seriesflow.plans.regional.readings import (
    DAILY_SERIES,
    REGION_DAY_KEYS,
    REPORT_SERIES,
    get_daily_readings,
    daily_reports,
    filter_populated_regions,
    get_region_populations,
    previous_week_value,
    compute_weekly_cases,
)
from seriesflow.sources.feeds import Feeds

TOP_PLACES = 5
SPIKE_HISTORY = 15
SPIKE_FLOOR = 50
SPIKE_FACTOR = 5
MAX_ADMISSION_LAG = 21
MIN_LAG_PAIRS = 30


def _cases_within(days: int) -> Column:
    """Return the change in cases since the latest reading at least `days` earlier, however old."""
    return F.col("ncumul_conf") - F.last("ncumul_conf").over(
        DAILY_SERIES.days(None, -days)
    )


def regional_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 7- and 14-day case counts and incidence per 100,000 by region and day.

    Windows are based on calendar days, not rows, so regions that report twice a week are comparable
    with those that report daily. A metric is null until the region has enough history.
    """
    feeds = Feeds(spark, data_dir)
    cases = get_daily_readings(feeds.read("region_reports"), "ncumul_conf").select(
        *REGION_DAY_KEYS,
        _cases_within(7).alias("cases_7d"),
        _cases_within(14).alias("cases_14d"),
    )
    return lookup(
        cases, get_region_populations(feeds.read("regions")), "region_code"
    ).select(
        *cases.columns,
        per_100k(F.col("cases_7d")).alias("incidence_7d"),
        per_100k(F.col("cases_14d")).alias("incidence_14d"),
    )


def weekly_case_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly new cases, growth factor and doubling time (negative if halving) per region.

    Growth is null unless new cases are positive in both the current and previous calendar week.
    """
    new_cases = F.col("new_cases")
    growth = F.col("growth_factor")
    return (
        compute_weekly_cases(Feeds(spark, data_dir).read("region_reports"))
        .withColumn(
            "growth_factor",
            F.when(
                new_cases > 0, safe_ratio(new_cases, previous_week_value("new_cases"))
            ),
        )
        .withColumn("doubling_days", F.try_divide(F.lit(7 * math.log(2)), F.ln(growth)))
    )


def top_incidence_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five regions by new cases per 100,000 for each country and week.

    Only regions with a country, a population and totals for the current and previous week are
    ranked. Ties are broken by ascending region code.
    """
    feeds = Feeds(spark, data_dir)
    # Round to six decimals so that equal rates tie despite floating-point error.
    rank_window = Window.partitionBy("alpha2", "week_start").orderBy(
        F.round("incidence", 6).desc(), "region_code"
    )
    return (
        compute_weekly_cases(feeds.read("region_reports"))
        .filter(F.isnotnull("new_cases"))
        .join(filter_populated_regions(feeds.read("regions"), "alpha2"), "region_code")
        .withColumn("incidence", per_100k(F.col("new_cases")))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= TOP_PLACES)
        .select(
            "alpha2", "week_start", "place", "region_code", "new_cases", "incidence"
        )
    )


def monthly_case_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly new cases and admissions by region, country, continent and grand total.

    Regions without a known country or continent are grouped under `unknown`, so that every level
    sums to the same totals.
    """
    feeds = Feeds(spark, data_dir)
    region_months = (
        get_daily_readings(feeds.read("region_reports"), "ncumul_conf", "new_hosp")
        .withColumn("change", DAILY_SERIES.change(F.col("ncumul_conf")))
        .groupBy("region_code", F.trunc("report_date", "month").alias("month_start"))
        .agg(F.sum("change").alias("new_cases"), F.sum("new_hosp").alias("admissions"))
    )
    region_dim = lookup(feeds.read("regions"), feeds.read("countries"), "alpha2")
    area_by_level = {
        "region": F.col("region_code"),
        "country": F.coalesce("alpha2", F.lit("unknown")),
        "continent": F.coalesce("continent", F.lit("unknown")),
        "all": F.lit("all"),
    }
    level_map = F.map_from_arrays(
        F.lit(list(area_by_level)), F.array(*area_by_level.values())
    )
    return (
        lookup(region_months, region_dim, "region_code")
        .select("*", F.explode(level_map).alias("area_level", "area"))
        .groupBy("month_start", "area_level", "area")
        .agg(
            F.sum("new_cases").alias("new_cases"),
            F.sum("admissions").alias("admissions"),
            F.count("*").alias("n_regions"),
        )
    )


def high_incidence_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each region's runs of at least 100 weekly cases per 100,000, with their peaks.

    Only a reading below the threshold ends a wave; missing days do not. `is_ongoing` marks a wave
    that includes the region's latest reading.
    """
    feeds = Feeds(spark, data_dir)
    # 100 per 100,000 is one case per thousand inhabitants.
    is_high = F.coalesce(F.col("cases") >= F.col("population_k"), F.lit(False))
    return (
        get_daily_readings(feeds.read("region_reports"), "ncumul_conf")
        .withColumn("cases", _cases_within(7))
        .join(
            filter_populated_regions(feeds.read("regions"), "population_k"),
            "region_code",
        )
        .withColumns(
            {
                "wave": F.count_if(~is_high).over(DAILY_SERIES.so_far),
                "is_last": F.isnull(DAILY_SERIES.following("report_date")),
            }
        )
        .filter(is_high)
        .groupBy("region_code", "wave")
        .agg(
            F.min("report_date").alias("start_date"),
            F.max("report_date").alias("end_date"),
            F.count("*").alias("n_reports"),
            F.max("cases").alias("peak_cases"),
            F.min_by("report_date", F.struct(-F.col("cases"), "report_date")).alias(
                "peak_date"
            ),
            F.bool_or("is_last").alias("is_ongoing"),
        )
        .drop("wave")
    )


def case_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies in daily cases: downward revisions and spikes far above the rolling median.

    A `drop` is any decrease in the cumulative total. A `spike` is an increase of more than 50 cases
    and more than five times the median of the previous 15 changes.
    """
    new_conf = F.col("new_conf")
    baseline = F.col("usual")
    history = F.collect_list(new_conf).over(
        DAILY_SERIES.window.rowsBetween(-SPIKE_HISTORY, -1)
    )
    median = F.get(F.sort_array("history"), SPIKE_HISTORY // 2)
    flag_rules = {"drop": new_conf < 0, "spike": new_conf > SPIKE_FACTOR * baseline}
    return (
        get_daily_readings(Feeds(spark, data_dir).read("region_reports"), "ncumul_conf")
        .withColumn("new_conf", DAILY_SERIES.difference(F.col("ncumul_conf")))
        .withColumn("history", history)
        .filter((new_conf < 0) | (new_conf > SPIKE_FLOOR))
        .withColumn("usual", F.when(F.array_size("history") == SPIKE_HISTORY, median))
        .select(
            *REGION_DAY_KEYS,
            new_conf,
            baseline,
            first_matching_label(flag_rules).alias("flag"),
        )
        .filter(F.isnotnull("flag"))
    )


def case_admission_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each region's daily cases with hospital admissions at lags of 0 to 21 days.

    The lag with the highest correlation is the lead time for hospitals. Lags with fewer than 30
    paired observations are excluded.
    """
    is_next_day = DAILY_SERIES.previous("report_date") == F.date_sub("report_date", 1)
    admission = F.when(
        F.isnotnull("new_hosp"),
        F.struct(
            F.col("report_date").alias("admitted_on"),
            F.col("new_hosp").alias("admissions"),
        ),
    )
    both_vary = (F.min("cases") < F.max("cases")) & (
        F.min("admissions") < F.max("admissions")
    )
    return (
        daily_reports(
            Feeds(spark, data_dir).read("region_reports"), "ncumul_conf", "new_hosp"
        )
        .withColumn(
            "cases", F.when(is_next_day, DAILY_SERIES.difference(F.col("ncumul_conf")))
        )
        .withColumn(
            "ahead",
            F.collect_list(admission).over(DAILY_SERIES.days(0, MAX_ADMISSION_LAG)),
        )
        .filter(F.isnotnull("cases"))
        .select(*REGION_DAY_KEYS, "cases", F.inline("ahead"))
        .groupBy(
            "region_code", F.datediff("admitted_on", "report_date").alias("lag_days")
        )
        .agg(
            F.count("*").alias("n_pairs"),
            F.when(both_vary, _correlation("cases", "admissions")).alias("correlation"),
        )
        .filter(F.col("n_pairs") >= MIN_LAG_PAIRS)
    )


def _correlation(x: str, y: str) -> Column:
    """Compute the Pearson correlation without `corr`, which fails the job on a constant column."""
    return F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))


def enforce_monotonic_totals(reports: DataFrame) -> DataFrame:
    """Cap each cumulative total at the minimum of all later totals, then derive the deltas."""
    total = F.col("ncumul_conf")
    repaired_total = F.col("repaired_conf")

    def repair_totals(df: DataFrame, series: Series) -> DataFrame:
        reversed_series = series.backwards
        previous_total = F.coalesce(reversed_series.following(total), total)
        running_min = F.least(
            F.min(total).over(reversed_series.so_far), F.col("lowest_later")
        )
        return df.withColumns(
            {"repaired_conf": running_min, "previous": previous_total}
        )

    columns = ["report_id", *REGION_DAY_KEYS, "ncumul_conf"]
    totals = reports.select(columns).filter(all_not_null(*columns))
    return (
        ChunkedSeries.split(totals, REPORT_SERIES)
        .carry("lowest_later", F.min(total), F.min, backwards=True)
        .apply(repair_totals, reads=["ncumul_conf"])
        .rows.select(
            *columns,
            repaired_total,
            # The previous repaired total is min(current repaired total, previous reported total).
            F.greatest(repaired_total - F.col("previous"), F.lit(0)).alias("new_conf"),
            F.greatest(F.col("previous") - total, F.lit(0)).alias("withdrawn"),
        )
    )


def repair_cumulative_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply downward revisions retroactively so that cumulative case counts never decrease.

    The deltas in `new_conf` are then non-negative and sum to the overall increase in the total.
    `withdrawn` is the number of cases that a report retracted.
    """
    return enforce_monotonic_totals(Feeds(spark, data_dir).read("region_reports"))
