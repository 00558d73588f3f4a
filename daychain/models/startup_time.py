"""Predict startup time from a report's hardware, platform and add-ons."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daychain.functions import payload
from daychain.functions.dates import is_valid_date
from daychain.functions.payload import DEFAULT_LAYOUT, Layout
from daychain.functions.quoting import alias_expressions
from daychain.functions.validity import WIDE
from daychain.models.features import with_features
from daychain.operators.parsing import check_reports
from daychain.operators.skew import find_hot_keys, join_per_key
from daychain.sources.scratch import materialize, materialize_and_count

_NUMERIC_FEATURES = ("ln(cpus)", "ln(memory_in_mb)", "log1p(addons)")
_CATEGORICAL_FEATURES = ("os", "channel")
# Pseudo-count that shrinks each category's multiplier towards 1 to stabilize rare categories.
_PRIOR_REPORTS = 20
_RIDGE = 0.01


def predict_startup_times(
    reports: DataFrame, as_of: date, train_before: date, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Train on reports with a ping date before ``train_before`` and predict for the rest.

    Slow hardware has a multiplicative effect on startup time, so the model is linear in log
    space, with a multiplier for each OS and channel.
    """
    examples, train_count = materialize_and_count(
        _extract_startup_measurements(reports, as_of, layout),
        f"this_ping < '{train_before}'",
    )
    if not train_count:
        return examples.limit(0).selectExpr(
            "id", "first_paint", "double(NULL) AS predicted_ms"
        )

    train_df = examples.filter(f"this_ping < '{train_before}'")
    model = LinearRegression(regParam=_RIDGE, solver="normal").fit(
        with_features(train_df, _NUMERIC_FEATURES).selectExpr(
            "features", "ln(first_paint) AS label"
        )
    )
    terms = [
        f"{weight}D * {term}"
        for weight, term in zip(model.coefficients, _NUMERIC_FEATURES)
    ]
    predicted = examples.selectExpr(
        "*", f"{model.intercept}D + {' + '.join(terms)} AS log_ms"
    )
    for column in _CATEGORICAL_FEATURES:
        effect_expr = (
            f"sum(ln(first_paint) - log_ms) / (count(*) + {_PRIOR_REPORTS}) AS effect"
        )
        train_predictions = predicted.filter(f"this_ping < '{train_before}'")
        effects = train_predictions.groupBy(column).agg(F.expr(effect_expr))
        predicted = (
            join_per_key(
                predicted,
                materialize(effects),
                find_hot_keys(examples, [column]),
                "left",
            )
            .withColumn("log_ms", F.expr("log_ms + coalesce(effect, 0)"))
            .drop("effect")
        )
    test_predictions = predicted.filter(f"this_ping >= '{train_before}'")
    return test_predictions.selectExpr(
        "id", "first_paint", "exp(log_ms) AS predicted_ms"
    )


def _extract_startup_measurements(
    reports: DataFrame, as_of: date, layout: Layout
) -> DataFrame:
    columns = {
        **payload.app_columns(["os", "channel"]),
        **payload.system_columns(),
        "first_paint": payload.timing_columns()["first_paint"],
        "addons": "size(addon_section)",
    }
    return (
        check_reports(reports, WIDE, ["app", "architecture", "timings"], layout)
        .filter(f"valid AND {is_valid_date('this_ping', as_of)}")
        .selectExpr("id", "this_ping", *alias_expressions(**columns))
        .filter("cpus > 0 AND memory_in_mb > 0 AND first_paint > 0")
        .distinct()
    )
