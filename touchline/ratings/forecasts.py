"""Win, draw and loss forecasts for the latest season, from a model trained on earlier seasons."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    coalesce,
    col,
    count,
    floor,
    least,
    lit,
    log,
    percentile,
    struct,
    unix_date,
    when,
)

from touchline.functions.results import RESULT_CODES
from touchline.functions.values import coalesce_zero
from touchline.operators.groups import explode_variants
from touchline.operators.learning import fit_classifier
from touchline.runtime import materialize

PROBABILITY_COLUMNS = dict(zip(RESULT_CODES, ("p_win", "p_draw", "p_loss")))

# Smooth each team's form with a prior of this many drawn games, so small samples shrink towards zero.
_PRIOR_GAMES = 8
# Use this quantile of match dates as the season start, so a few misdated matches cannot shift it.
_OPENING_SHARE = 0.01
_FORM_METRICS = ("margin", "outcome")


def predict_match_results(matches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return home result probabilities for the latest season's clean matches, and the model and baseline log loss.

    The features are the differences between the two teams' mean goal margin and mean outcome on
    earlier dates. The model is trained only on matches played before the latest season started.
    The few test matches dated before that start use a model trained on matches before the earliest
    of them. This prevents data leakage from a forecast's own date or later.
    """
    matches = materialize(matches.drop("kick_off", "round", "venue"))
    latest_season = matches.agg(F.max("season")).first()[0]
    examples = materialize(
        _with_form_differences(matches).withColumn("day", unix_date("match_date"))
    )
    train = examples.filter(col("season") != lit(latest_season))
    test = examples.filter(col("season") == lit(latest_season))
    first_day, season_start = test.agg(
        F.min("day"), floor(percentile("day", _OPENING_SHARE))
    ).first()

    def fit_and_predict(cutoff_day: int | None, test_rows: DataFrame) -> DataFrame:
        probabilities = fit_classifier(
            train.filter(col("day") < lit(cutoff_day)),
            _FORM_METRICS,
            "result",
            RESULT_CODES,
        )
        return test_rows.select("row_id", "result", *probabilities).toDF(
            "row_id", "result", *PROBABILITY_COLUMNS.values()
        )

    forecasts = fit_and_predict(
        season_start, test.filter(col("day") >= lit(season_start))
    )
    if first_day != season_start:
        forecasts = forecasts.union(
            fit_and_predict(first_day, test.filter(col("day") < season_start))
        )
    return forecasts, _compute_log_loss(forecasts, train)


def _with_form_differences(matches: DataFrame) -> DataFrame:
    """Compute home-minus-away form features. Pre-aggregation limits each team's window to one row per date."""
    # asinh dampens large margins: each extra goal is less informative, and outliers cannot dominate a team's form.
    margin = asinh(col("gf").cast("long") - col("ga")).cast("decimal(9,6)")
    outcome = when(col("result") == "W", 1).when(col("result") == "L", -1).otherwise(0)
    sides = explode_variants(
        {"club": col("team"), "margin": margin, "outcome": outcome},
        {"club": col("opponent"), "margin": -margin, "outcome": -outcome},
    )
    by_club_and_date = matches.select("league", "match_date", sides).groupBy(
        "league", "club", "match_date"
    )
    daily = by_club_and_date.agg(
        count("*").alias("games"), *(F.sum(name).alias(name) for name in _FORM_METRICS)
    )
    history_window = (
        Window.partitionBy("league", "club")
        .orderBy("match_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    smoothed_count = F.sum("games").over(history_window) + _PRIOR_GAMES
    means = [
        coalesce_zero(
            F.sum(name).over(history_window).cast("double") / smoothed_count
        ).alias(name)
        for name in _FORM_METRICS
    ]
    form = materialize(
        daily.select("league", "club", "match_date", struct(*means).alias("form"))
    )

    for side, name in (("home", "team"), ("away", "opponent")):
        matches = matches.join(
            form.toDF("league", name, "match_date", side),
            ["league", name, "match_date"],
        )
    differences = [
        (col(f"home.{name}") - col(f"away.{name}")).alias(name)
        for name in _FORM_METRICS
    ]
    return matches.select("row_id", "season", "match_date", "result", *differences)


def _compute_log_loss(forecasts: DataFrame, train: DataFrame) -> DataFrame:
    """Compute the log loss of the forecasts and of a baseline that always predicts the training set's class priors."""
    true_class_prob = coalesce(
        *(
            when(col("result") == code, col(name))
            for code, name in PROBABILITY_COLUMNS.items()
        )
    )
    losses = forecasts.groupBy("result").agg(
        count("*").alias("matches"), F.sum(-log(true_class_prob)).alias("loss")
    )
    train_count = train.groupBy().count().scalar()
    class_priors = (
        train.groupBy("result").count().withColumn("share", col("count") / train_count)
    )
    return losses.join(class_priors, "result", "left").agg(
        coalesce_zero(F.sum("matches")).alias("test_rows"),
        (F.sum("loss") / F.sum("matches")).alias("log_loss"),
        (F.sum(-log("share") * col("matches")) / F.sum("matches")).alias(
            "baseline_log_loss"
        ),
    )


def compute_calibration(forecasts: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute the mean predicted probability and observed frequency per outcome and probability bin."""
    outcomes = explode_variants(
        *(
            {"outcome": lit(code), "chance": col(name)}
            for code, name in PROBABILITY_COLUMNS.items()
        )
    )
    bin_start = least(floor(col("chance") * num_bins), lit(num_bins - 1)) / num_bins
    binned = forecasts.select("result", outcomes).groupBy(
        "outcome", bin_start.alias("chance_from")
    )
    return binned.agg(
        count("*").alias("matches"),
        avg("chance").alias("mean_chance"),
        avg((col("result") == col("outcome")).cast("int")).alias("observed_share"),
    )
