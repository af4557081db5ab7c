"""Attribute sales to ad campaigns, accounting for lagged effects.

Orders carry no campaign id, so effects are estimated from how a store's daily sales vary with its spend. Each day's
spend carries over for two weeks with geometric decay (adstock). Sales are modelled as each campaign's adstocked spend
times its return on ad spend (ROAS), plus weekday seasonality and a trend that are refitted for every eight-week
season. The model is hierarchical: campaign ROAS is shrunk towards the store's, and store ROAS towards the group's.
Small campaigns and new stores therefore stay close to their priors, while large ones are driven by their own data.

This is a ridge regression, solved with matrix-free conjugate gradients. Each iteration aggregates the spend once by
campaign and once by day, for all stores together. Every window is bounded by the number of calendar days.

The estimates are observational. Spend that is raised in anticipation of higher sales receives too much credit.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.aggregates import zero_if_null, safe_divide, total
from tillbook.operators.calendar import fill_gaps
from tillbook.operators.finance import ad_facts, aggregate_daily, sales_facts
from tillbook.operators.relational import broadcast_join_if_small
from tillbook.runtime import materialize

ADSTOCK_DAYS = 14
SEASON_DAYS = 56

# Candidate fractions of the effect remaining after one day. Each store uses its best fit, defaulting to the first.
_CARRYOVER_RATES = (0.4, 0.2, 0.6, 0.0, 0.8)
# The noise prior adds one pseudo-day whose error is this fraction of mean sales, so short histories are weak evidence.
_PRIOR_NOISE = 0.3
_TOLERANCE = 1e-3
_STORE_DAY_KEY = ["store_id", "day"]


def campaign_attribution(
    orders: DataFrame,
    ad_spend: DataFrame,
    stores: DataFrame,
    store_stddev: float = 2.0,
    campaign_stddev: float = 1.0,
) -> DataFrame:
    """Return each campaign's spend, attributed sales and ROAS, along with the underlying store-level fit.

    Uses the full history. ``store_stddev`` is the prior standard deviation of store ROAS around the group's, and
    ``campaign_stddev`` that of campaign ROAS around the store's. Estimates are null only if no store's spend varies
    beyond its weekly pattern.
    """
    day = F.unix_date("spend_date").alias("day")
    daily_spend = materialize(
        ad_spend.groupBy("campaign_id", "store_id", day).agg(
            total("spend_minor").alias("spend_minor")
        )
    )
    store_days = materialize(
        _fit_stores(aggregate_daily(sales_facts(orders, stores), ad_facts(ad_spend)))
    )

    store_fits = store_days.select(
        "store_id", "carryover", "xx", "xy", "noise"
    ).dropDuplicates(["store_id"])
    marginal_variance = store_stddev**2 * F.col("xx") + F.col("noise")
    group_roas = (
        store_fits.where(F.col("xx") >= 1)
        .agg(
            F.sum(F.col("xy") / marginal_variance)
            / F.sum(F.col("xx") / marginal_variance)
        )
        .first()[0]
    )
    weights = _solve_dual_weights(
        store_days, daily_spend, group_roas or 0.0, store_stddev**2, campaign_stddev**2
    )

    spend = F.col("spend_minor")
    campaigns = (
        broadcast_join_if_small(daily_spend, weights, _STORE_DAY_KEY)
        .groupBy("campaign_id", "store_id")
        .agg(
            total(spend).alias("spend_minor"),
            F.sum(spend * F.col("weight")).alias("pull"),
        )
    )
    store_weighted_spend = weights.groupBy("store_id").agg(
        F.sum(F.col("ad_spend_minor") * F.col("weight")).alias("store_pull")
    )
    store_roas = F.lit(group_roas) + store_stddev**2 * F.col("store_pull")
    roas = _clip_at_zero(store_roas + campaign_stddev**2 * F.col("pull"))
    return broadcast_join_if_small(
        campaigns, store_fits.join(store_weighted_spend, "store_id"), ["store_id"]
    ).select(
        "store_id",
        "campaign_id",
        "spend_minor",
        (roas * spend).alias("attributed_sales_minor"),
        F.when(spend != 0, roas).alias("roas"),
        _clip_at_zero(store_roas).alias("store_roas"),
        (store_stddev * F.sqrt(F.col("noise") / marginal_variance)).alias(
            "store_roas_error"
        ),
        F.col("carryover").alias("daily_carryover"),
    )


def _fit_stores(daily: DataFrame) -> DataFrame:
    """Regress each store's sales ``y`` on total adstocked spend ``x``, and return its days for the best ``carryover``.

    Gaps are filled only between a season's first and last active day, so an outlier date does not add empty years.
    """
    day = F.unix_date("business_date")
    store_window = Window.partitionBy("store_id")
    season = F.floor((day - F.min(day).over(store_window)) / SEASON_DAYS)
    with_season = daily.select(
        "store_id",
        season.alias("season"),
        day.alias("day"),
        "sales_minor",
        "ad_spend_minor",
    )
    filled = fill_gaps(with_season, ["store_id", "season"], "day").fillna(0)
    candidates = filled.select(
        "*",
        F.posexplode(F.lit(list(_CARRYOVER_RATES))).alias("preference", "carryover"),
    )
    candidates = candidates.withColumns(
        {"x": _adstock("ad_spend_minor"), "y": F.col("sales_minor").cast("double")}
    )

    x, y, xx, xy = map(F.col, ["x", "y", "xx", "xy"])
    candidate_window = Window.partitionBy("store_id", "carryover")
    with_sums = _remove_trend_and_seasonality(candidates, "x", "y").withColumns(
        {
            "xx": F.sum(x * x).over(candidate_window),
            "xy": F.sum(x * y).over(candidate_window),
        }
    )
    explained_ss = F.when((xx >= 1) & (xy > 0), xy * xy / xx).otherwise(0.0)
    prior_ss = (
        (_PRIOR_NOISE * F.avg("sales_minor").over(candidate_window)) ** 2
        + F.avg("ad_spend_minor").over(candidate_window) ** 2
        + 1
    )
    noise_variance = (F.sum(y * y).over(candidate_window) - explained_ss + prior_ss) / (
        F.sum("freedom").over(candidate_window) + 1
    )
    rank = F.dense_rank().over(store_window.orderBy(explained_ss.desc(), "preference"))
    return with_sums.withColumns({"noise": noise_variance, "place": rank}).where(
        F.col("place") == 1
    )


def _solve_dual_weights(
    store_days: DataFrame,
    daily_spend: DataFrame,
    group_roas: float,
    store_variance: float,
    campaign_variance: float,
) -> DataFrame:
    """Return the ``weight`` per store and day: the change in ROAS per unit of spend and per unit of prior variance.

    This solves the dual form of the regression, which has one unknown per day regardless of the number of campaigns.
    """
    store_window = Window.partitionBy("store_id")
    campaign_window = Window.partitionBy("campaign_id", "store_id")
    residual, direction, squared_norm, weight = map(
        F.col, ["residual", "direction", "size", "weight"]
    )
    spend = F.col("spend_minor")
    store_spend = F.col("ad_spend_minor")
    initial_residual = F.col("y") - group_roas * F.col("x")
    state = store_days.withColumns(
        {
            "solution": F.lit(0.0),
            "residual": initial_residual,
            "direction": initial_residual,
        }
    )
    state = state.withColumns(
        {
            "size": F.sum(residual**2).over(store_window),
            "weight": _adstock("direction", ahead=True),
        }
    )
    state = materialize(state.withColumn("goal", _TOLERANCE**2 * (squared_norm + 1)))

    # Converged stores take no further steps, since those would only fit rounding errors.
    not_converged = squared_norm > F.col("goal")
    while not state.where(not_converged).isEmpty():
        weighted_spend = broadcast_join_if_small(
            daily_spend, state.select(*_STORE_DAY_KEY, weight), _STORE_DAY_KEY
        )
        weighted_spend = weighted_spend.withColumn(
            "pull", F.sum(spend * weight).over(campaign_window)
        )
        campaign_effects = weighted_spend.groupBy(_STORE_DAY_KEY).agg(
            F.sum(spend * F.col("pull")).alias("own")
        )
        total_effect = campaign_variance * zero_if_null(
            "own"
        ) + store_variance * store_spend * F.sum(store_spend * weight).over(
            store_window
        )
        with_effects = (
            state.join(campaign_effects, _STORE_DAY_KEY, "left")
            .withColumn("echo", total_effect)
            .withColumn("echo", _adstock("echo"))
        )

        matvec_product = F.col("echo") + F.col("noise") * direction
        step_size = F.col("step")
        new_squared_norm = F.sum(residual**2).over(store_window)
        state = materialize(
            _remove_trend_and_seasonality(with_effects, "echo")
            .withColumn(
                "step",
                zero_if_null(
                    safe_divide(
                        F.when(not_converged, squared_norm),
                        F.sum(direction * matvec_product).over(store_window),
                    )
                ),
            )
            .withColumns(
                {
                    "solution": F.col("solution") + step_size * direction,
                    "residual": residual - step_size * matvec_product,
                }
            )
            .withColumns(
                {
                    "direction": residual
                    + zero_if_null(safe_divide(new_squared_norm, squared_norm))
                    * direction,
                    "size": new_squared_norm,
                }
            )
            .withColumn("weight", _adstock("direction", ahead=True))
            .select(state.columns)
        )
    return materialize(
        state.select(
            *_STORE_DAY_KEY,
            store_spend,
            _adstock("solution", ahead=True).alias("weight")
        )
    )


def _adstock(column: str, ahead: bool = False) -> Column:
    """Return the geometrically weighted average over the two weeks ending on each day, or starting on it if ``ahead``."""
    carryover = F.col("carryover")
    day_window = Window.partitionBy("store_id", "carryover").orderBy("day")
    adstock_window = (
        day_window.rangeBetween(0, ADSTOCK_DAYS - 1)
        if ahead
        else day_window.rangeBetween(1 - ADSTOCK_DAYS, 0)
    )
    weighted_sum = F.aggregate(
        F.collect_list(F.struct("day", column)).over(adstock_window),
        F.lit(0.0),
        lambda acc, entry: acc
        + entry[column] * carryover ** F.abs(entry["day"] - F.col("day")),
    )
    return weighted_sum * (1 - carryover) / (1 - carryover**ADSTOCK_DAYS)


def _remove_trend_and_seasonality(df: DataFrame, *columns: str) -> DataFrame:
    """Remove each season's weekday means and trend from ``columns``. ``freedom`` holds each day's degrees of freedom."""
    season_window = Window.partitionBy("store_id", "carryover", "season")
    weekday_window = Window.partitionBy(
        "store_id", "carryover", "season", F.pmod("day", F.lit(7))
    )
    centred = df.withColumn("drift", F.col("day")).withColumns(
        {
            **{
                name: F.col(name) - F.avg(name).over(weekday_window)
                for name in (*columns, "drift")
            },
            "freedom": 1 - 1 / F.count("*").over(weekday_window),
        }
    )
    centred_day = F.col("drift")
    slopes = {
        name: safe_divide(
            F.sum(centred_day * F.col(name)).over(season_window),
            F.sum(centred_day**2).over(season_window),
        )
        for name in columns
    }
    return centred.withColumns(
        {
            name: F.col(name) - centred_day * zero_if_null(slope)
            for name, slope in slopes.items()
        }
    )


def _clip_at_zero(value: Column) -> Column:
    return F.when(value < 0, 0.0).otherwise(value)
