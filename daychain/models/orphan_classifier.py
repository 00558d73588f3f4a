"""Predict from a report's own fields whether it is superseded, when other copies are absent."""

from functools import partial, reduce

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame

from daychain.concurrency import run_concurrently
from daychain.functions.ordering import random_sort_key
from daychain.models.features import fit_probability, with_features
from daychain.operators.groups import best_per_group
from daychain.operators.orphans import BEST_FIRST, ranked_days, report_outcomes
from daychain.schemas import TIMING_COLUMNS
from daychain.sources.files import HadoopFiles
from daychain.sources.scratch import materialize

_FOLDS = 2
_DEFAULT_SCORE = 0.5

_INPUT_COLUMNS = (
    "thisping",
    "lastping",
    "ndays",
    "ndays_with_session_data",
    "channel",
    "app_build_id",
    *TIMING_COLUMNS,
)
_THIS_DAY = "unix_date(try_cast(thisping AS DATE))"
_LAST_DAY = "unix_date(try_cast(lastping AS DATE))"
_FEATURES = (
    _THIS_DAY,
    _LAST_DAY,
    f"{_THIS_DAY} - {_LAST_DAY}",
    "ndays",
    "ndays_with_session_data",
    "try_divide(ndays_with_session_data, ndays)",
    "channel = 'release'",
    "try_cast(app_build_id AS BIGINT)",
    *TIMING_COLUMNS,
)


def train_orphan_classifier(
    days: DataFrame, model_path: str, seed: int = 0
) -> DataFrame:
    """Train on day rows, save the model, and return each report's ``is_orphan`` and ``score``.

    The model is one random forest per fold of the reports, each trained with that fold held out,
    so every returned score is an out-of-fold prediction.
    """
    labels = report_outcomes(ranked_days(days))
    labelled = _build_report_features(days).join(labels, "id")
    fold_expr = f"pmod({random_sort_key(seed, 'id')}, {_FOLDS}) AS fold"
    examples = materialize(
        labelled.selectExpr("id", "features", "is_orphan", fold_expr)
    )

    def score_fold(fold: int) -> DataFrame:
        train_df = examples.filter(f"fold != {fold}")
        test_df = examples.filter(f"fold = {fold}")
        if train_df.isEmpty():
            return test_df.selectExpr("*", f"{_DEFAULT_SCORE}D AS score")
        forest = fit_probability(train_df, "is_orphan", seed)
        forest.save(f"{model_path}/fold-{fold}")
        return forest.transform(test_df)

    scored = run_concurrently(
        days.sparkSession, *(partial(score_fold, n) for n in range(_FOLDS))
    )
    return reduce(DataFrame.union, scored).select("id", "is_orphan", "score")


def score_orphans(days: DataFrame, model_path: str) -> DataFrame:
    """Return ``(id, score)`` per report in new day rows, averaging the saved forests' scores."""
    fold_dirs = HadoopFiles(days.sparkSession).names_in(model_path)
    if not fold_dirs:
        raise FileNotFoundError(f"there is no model at {model_path}")
    reports = _build_report_features(days)
    score_cols = [f"score_{index}" for index in range(len(fold_dirs))]
    for fold_dir, score_col in zip(fold_dirs, score_cols):
        forest = RandomForestRegressionModel.load(f"{model_path}/{fold_dir}")
        reports = forest.setPredictionCol(score_col).transform(reports)
    return reports.selectExpr(
        "id", f"({' + '.join(score_cols)}) / {len(score_cols)} AS score"
    )


def _build_report_features(days: DataFrame) -> DataFrame:
    """Build ``features`` from each report's top-ranked row. A report's rows usually all agree."""
    distinct_rows = days.select("id", *_INPUT_COLUMNS).distinct()
    best_rows = best_per_group(distinct_rows, ["id"], [*BEST_FIRST, *_INPUT_COLUMNS])
    return with_features(best_rows, _FEATURES).select("id", "features")
