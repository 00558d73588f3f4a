"""Tests for the ML models, evaluated on held-out reports."""

import json
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from daychain import schemas
from daychain.models.orphan_classifier import score_orphans, train_orphan_classifier
from daychain.models.startup_time import predict_startup_times
from daychain.models.usage_segments import segment_usage
from daychain.queries.equivalent_sql import equivalent_sql
from daychain.schemas import BIGINT, INT, STRING, schema_of
from daychain.sources.tables import load_table
from tests.support.builders import (
    ADDONS_KEY,
    AS_OF,
    SYSINFO_KEY,
    active_day,
    day_row,
    desktop_report,
    make_df,
)
from tests.support.comparison import connect


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_orphan_classifier_outperforms_ping_date_baseline(
    spark, sample_dir, awkward_dir, output
):
    days_df = load_table(spark, sample_dir, "archive_days")
    predictions = (
        train_orphan_classifier(days_df, output).toPandas().set_index("id").sort_index()
    )
    labels = connect(sample_dir).execute(equivalent_sql("orphan_labels")).df()
    labels = labels.set_index("id").sort_index()
    assert predictions.is_orphan.to_dict() == labels.is_orphan.to_dict()
    assert predictions.score.between(0, 1).all()
    assert predictions.score.mean() == pytest.approx(labels.is_orphan.mean(), abs=0.03)
    baseline_auc = area_under_roc(-labels.thisping.fillna("").rank(), labels.is_orphan)
    assert area_under_roc(predictions.score, labels.is_orphan) > baseline_auc + 0.1

    reloaded_predictions = (
        score_orphans(days_df, output).toPandas().set_index("id").sort_index()
    )
    assert (
        area_under_roc(reloaded_predictions.score, labels.is_orphan)
        > baseline_auc + 0.1
    )
    edge_case_predictions = score_orphans(
        load_table(spark, awkward_dir, "archive_days"), output
    ).toPandas()
    assert edge_case_predictions.score.between(0, 1).all()


@pytest.mark.parametrize("reports", [1, 12])
def test_orphan_classifier_handles_training_data_without_orphans(
    spark, output, reports
):
    days_df = make_df(
        spark, schemas.DAYS, [day_row(f"r{n}", f"k{n}") for n in range(reports)]
    )
    scores = [row.score for row in train_orphan_classifier(days_df, output).collect()]
    assert len(scores) == reports and all(0 <= score <= 0.5 for score in scores)


def test_predicts_startup_time_from_single_training_report(spark):
    pings = ["2014-01-05", "2014-03-01"]
    rows = [(ping, json.dumps(desktop_report(ping=ping))) for ping in pings]
    reports_df = make_df(spark, schemas.REPORTS, rows)
    [row] = predict_startup_times(
        reports_df, AS_OF, train_before=date(2014, 2, 1)
    ).collect()
    assert row.predicted_ms == pytest.approx(700)
    assert (
        predict_startup_times(
            reports_df, AS_OF, train_before=date(2014, 1, 1)
        ).collect()
        == []
    )


def test_identical_usage_maps_to_same_segment(spark):
    usage_schema = schema_of(id=STRING, days=INT, sessions=BIGINT, seconds=BIGINT)
    usage_df = make_df(
        spark, usage_schema, [(f"r{n}", 3, 3, 1000 * (n % 2)) for n in range(10)]
    )
    assert {
        (row.seconds, row.segment) for row in segment_usage(usage_df, 5).collect()
    } == {
        (0, 0),
        (1000, 1),
    }


def make_client_uploads(client_id: int, rng: random.Random) -> list[tuple]:
    """Generate four synthetic reports for a client.

    Every fifth client keeps no day history between uploads, and every tenth is mobile.
    """
    sysinfo = {
        "cpuCount": rng.choice([2, 4, 8]),
        "memoryMB": rng.choice([1024, 2048, 4096, 8192]),
    }
    addons = {f"addon{n}": {} for n in rng.sample(range(30), rng.randrange(4))}
    country = rng.choice(["DE", "FR", "US"])
    ping = date(2014, 1, rng.randrange(1, 20))
    uploads = []
    for upload_index in range(4):
        last_ping = ping
        ping = ping + timedelta(days=rng.randrange(1, 10))
        active_dates = [ping] if client_id % 5 == 0 else [last_ping, ping]
        report = desktop_report(
            {str(day): active_day(client_id) for day in active_dates}, str(ping)
        )
        report.update(lastPingDate=str(last_ping), geoCountry=country)
        report["data"]["last"].update({SYSINFO_KEY: sysinfo, ADDONS_KEY: addons})
        if client_id % 10 == 0:
            current_env = {
                "geckoAppInfo": report.pop("geckoAppInfo"),
                **report.pop("data")["last"],
            }
            report.update(version=3, environments={"current": current_env})
        uploads.append((f"{client_id}/{upload_index}", json.dumps(report)))
    return uploads
