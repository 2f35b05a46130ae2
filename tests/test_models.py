"""Test ML models: held-out accuracy, parity with reference implementations, and insufficient training data."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, time, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, format_string, lit, split, when

from logsluice.models import (
    forecast,
    host_clusters,
    incident_detector,
    level_classifier,
    template_miner,
)
from logsluice.plans import learned
from logsluice.plans.inputs import load_entries
from logsluice.settings import LEVELS
from tests.support import (
    NOON,
    assert_rows_equal,
    make_entries_df,
    entry,
    make_table_df,
    make_log_file_rows,
    reference_entries,
    read_table,
    make_df,
)

FIVE_MINUTES = timedelta(minutes=5)


@pytest.fixture(params=["fleet_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def make_messages_df(spark, *labelled_messages):
    return make_entries_df(
        spark,
        make_log_file_rows(
            [entry("12:00:00.000", level, text) for level, text in labelled_messages]
        ),
    )


def make_host_entries_df(spark, levels):
    """Build a DataFrame with one entry per item in ``levels``, each on its own host."""
    rows_by_file = (
        make_log_file_rows([entry("12:00:00.000", level)], n, f"host{n}")
        for n, level in enumerate(levels)
    )
    return make_entries_df(spark, sum(rows_by_file, []))


def reference_window_counts(data_dir):
    """Count entries by level for each host and five-minute window."""
    window_counts = defaultdict(Counter)
    for row, parsed in reference_entries(data_dir):
        if row.host is not None and row.log_date:
            start = (
                datetime.combine(row.log_date, time())
                + parsed.tod_ms // 300_000 * FIVE_MINUTES
            )
            window_counts[row.host, start][parsed.level] += 1
    return window_counts


def test_level_classifier_beats_majority_class_baseline(spark, fleet_dir):
    rows = learned.predict_level_from_message(spark, fleet_dir).collect()
    holdout_entries = {
        (row.file_id, row.byte_offset, parsed.level)
        for row, parsed in reference_entries(fleet_dir)
        if parsed.level in LEVELS
        and " - " in row.line
        and (row.log_date or date.min) >= date(2025, 3, 14)
    }
    assert sorted(row[:3] for row in rows) == sorted(holdout_entries)
    majority_class_count = max(Counter(row.level for row in rows).values())
    assert sum(
        row.level == row.predicted_level for row in rows
    ) >= majority_class_count + 0.25 * len(rows)


@pytest.mark.parametrize(
    ("examples", "expected"),
    [
        (
            [("WARN", "disk nearly full"), ("ERROR", "write 7 failed")],
            ["WARN", "ERROR"],
        ),
        ([("WARN", "123")], ["WARN", "WARN"]),
        ([], ["INFO", "INFO"]),
    ],
)
def test_saved_classifier_scores_lines_with_corrupt_levels(
    spark, tmp_path, examples, expected
):
    level_classifier.fit_level_classifier(make_messages_df(spark, *examples)).save(
        str(tmp_path / "model")
    )
    corrupt_df = make_messages_df(
        spark, ("WA", "disk 3 nearly full"), ("???", "write 9 failed")
    )
    predictions_df = level_classifier.predict_levels(
        corrupt_df, PipelineModel.load(str(tmp_path / "model"))
    )
    assert [
        row.predicted_level for row in predictions_df.orderBy("byte_offset").collect()
    ] == expected


def roc_auc(labels, scores):
    labels = np.array(labels)
    scores = np.array(scores)
    return (np.sign(scores[labels, None] - scores[None, ~labels]).mean() + 1) / 2


def test_labels_windows_by_overlapping_incidents(spark, data_dir):
    incidents = [
        row
        for row in read_table(data_dir, "incidents")
        if row.closed_at and row.closed_at > row.opened_at
    ]

    def overlaps_incident(host, start):
        return any(
            row.host == host
            and row.opened_at < start + FIVE_MINUTES
            and row.closed_at > start
            for row in incidents
        )

    result_df = learned.predict_incident_intervals(spark, data_dir)
    holdout_windows = [
        key
        for key in reference_window_counts(data_dir)
        if key[1] >= datetime(2025, 3, 13)
    ]
    assert_rows_equal(
        result_df.drop("score"),
        [(*key, overlaps_incident(*key)) for key in holdout_windows],
    )
    assert all(0 <= row.score <= 1 for row in result_df.collect())


def test_incident_detector_beats_error_count_baseline(spark, fleet_dir):
    rows = learned.predict_incident_intervals(spark, fleet_dir).collect()
    window_counts = reference_window_counts(fleet_dir)
    labels = [row.in_incident for row in rows]
    error_counts = [window_counts[row[:2]]["ERROR"] for row in rows]
    assert roc_auc(labels, [row.score for row in rows]) > roc_auc(labels, error_counts)


def test_incident_detector_learns_from_non_error_features(spark):
    lines = []
    incidents = [
        (0, None, NOON, NOON + FIVE_MINUTES, None),
        (1, "host3", NOON, None, None),
    ]
    for host_id in range(2, 42):
        has_incident = host_id % 2 == 0
        texts = [entry("12:01:00.000", "WARN" if has_incident else "INFO")] * (
            3 + host_id % 5
        ) + [entry("12:02:00.000")]
        lines += make_log_file_rows([*texts, None], host_id, f"host{host_id}")
        incidents += [
            (host_id, f"host{host_id}", NOON, NOON + FIVE_MINUTES, "high")
        ] * has_incident
    features_df = incident_detector.window_features(make_entries_df(spark, lines))
    labelled_df = incident_detector.label_windows(
        features_df, make_table_df(spark, incidents, "incidents")
    )
    is_holdout = col("host").startswith("host3")
    rows = (
        incident_detector.IncidentDetector.fit(labelled_df.filter(~is_holdout))
        .score(labelled_df.filter(is_holdout))
        .collect()
    )
    assert roc_auc([row.in_incident for row in rows], [row.score for row in rows]) == 1


def test_window_features_do_not_leak_future_data(spark):
    lines = make_log_file_rows(
        [entry("11:50:00.000"), entry("12:04:59.999"), entry("12:05:00.000")]
    )
    before_df, after_df = (
        incident_detector.window_features(make_entries_df(spark, subset))
        for subset in (lines[:2], lines)
    )
    assert set(before_df.collect()) < set(after_df.collect())


def test_incident_detector_save_load_round_trip(spark, tmp_path):
    model = incident_detector.IncidentDetector(-1 / 3, {"now_errors": 0.1})
    model.save(spark, str(tmp_path))
    assert incident_detector.IncidentDetector.load(spark, str(tmp_path)) == model


def test_forecast_beats_hourly_mean_baseline(spark, fleet_dir):
    counts = Counter(
        (row.log_date, parsed.level, parsed.tod_ms // 3_600_000)
        for row, parsed in reference_entries(fleet_dir)
    )
    rows = learned.forecast_hourly_levels(spark, fleet_dir).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 192
    forecast_error = baseline_error = 0
    for level, start, n_actual, n_forecast in rows:
        assert n_actual == counts[start.date(), level, start.hour] and n_forecast >= 0
        forecast_error += abs(n_forecast - n_actual)
        baseline_error += abs(
            np.mean(
                [counts[date(2025, 3, day), level, start.hour] for day in range(3, 15)]
            )
            - n_actual
        )
    assert forecast_error < 0.8 * baseline_error


def test_forecast_captures_weekly_seasonality_and_ignores_past_outage(spark):
    lines = []
    for day_of_month in range(3, 15):
        day = date(2025, 3, day_of_month)
        volume = 2 if day.weekday() >= 5 else 10
        texts = [entry("09:00:00.000", "INFO")] * 3 * volume + [
            entry("23:59:59.999", "WARN")
        ] * volume
        outage_texts = [entry("04:00:00.000")] * 500 if day_of_month == 8 else []
        lines += make_log_file_rows(
            [*texts, *outage_texts, None, entry("09:00:00.000", "TRACE")],
            day_of_month,
            None,
            day,
        )
    lines += make_log_file_rows([entry("09:00:00.000")], 99, log_date=None)
    result_df = forecast.forecast_hourly_levels(
        make_entries_df(spark, lines), date(2025, 3, 16)
    )
    expected = [
        ("INFO", datetime(2025, 3, 16, 9), 0, 6.0),
        ("WARN", datetime(2025, 3, 16, 23), 0, 2.0),
        ("INFO", datetime(2025, 3, 17, 9), 0, 30.0),
        ("WARN", datetime(2025, 3, 17, 23), 0, 10.0),
    ]
    assert_rows_equal(result_df.filter(col("n_forecast") > 0), expected)


def test_forecast_trains_on_all_prior_days_with_logs(spark):
    mondays = [
        date(2025, 3, 10) - timedelta(weeks=weeks_ago) for weeks_ago in range(20)
    ]
    lines = [
        line
        for weeks_ago, day in enumerate(mondays)
        for line in make_log_file_rows(
            [entry("09:00:00.000")] * (2 if weeks_ago < 10 else 6), weeks_ago, None, day
        )
    ]
    result_df = forecast.forecast_hourly_levels(
        make_entries_df(spark, lines), date(2025, 3, 17), num_days=1
    )
    assert_rows_equal(
        result_df.filter(col("n_forecast") > 0),
        [("ERROR", datetime(2025, 3, 17, 9), 0, 4.0)],
    )


def test_forecast_does_not_leak_future_data(spark, fleet_dir):
    entries_df = load_entries(spark, fleet_dir)
    cutoff = date(2025, 3, 15)
    history_only_forecast_df = forecast.forecast_hourly_levels(
        entries_df.filter(col("log_date") < cutoff), cutoff
    )
    assert_rows_equal(
        forecast.forecast_hourly_levels(entries_df, cutoff).drop("n_actual"),
        history_only_forecast_df.drop("n_actual").collect(),
    )


def test_assigns_each_host_to_nearest_centroid(spark, data_dir):
    counts_by_host = defaultdict(Counter)
    for row, parsed in reference_entries(data_dir):
        if row.host is not None and parsed.level in LEVELS:
            counts_by_host[row.host][parsed.level] += 1
    result_df = learned.cluster_hosts_by_level_mix(spark, data_dir)
    expected_shares = [
        (host, *(counts[level] / counts.total() for level in LEVELS))
        for host, counts in counts_by_host.items()
    ]
    assert_rows_equal(result_df.drop("cluster"), expected_shares)

    rows = result_df.collect()
    shares = np.array([row[1:5] for row in rows])
    clusters = np.array([row.cluster for row in rows])
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [shares[clusters == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    distances = np.linalg.norm(shares[:, None] - centroids, axis=2)
    assert (
        distances[np.arange(len(rows)), clusters] <= distances.min(axis=1) + 0.01
    ).all()


@pytest.mark.parametrize(
    ("levels", "clusters"), [(["INFO"], [0]), (["INFO", "INFO", "WARN"], [1, 1, 0])]
)
def test_fewer_than_k_distinct_level_mixes_get_one_cluster_each(
    spark, levels, clusters
):
    result_df = host_clusters.cluster_hosts_by_level_mix(
        make_host_entries_df(spark, levels)
    )
    assert [row.cluster for row in result_df.orderBy("host").collect()] == clusters


def test_reseeds_empty_clusters_up_to_distinct_level_mix_count(spark):
    level_mix_df = host_clusters.compute_level_mix(
        make_host_entries_df(spark, ["INFO", "INFO", "WARN", "ERROR"])
    )
    centroids = host_clusters.refine_centres(
        level_mix_df, [(0.0,) * 4, (9.0,) * 4], num_clusters=4, tolerance=0.004
    )
    assert sorted(centroids) == [(0, 0, 0, 1), (0, 0, 1, 0), (0, 1, 0, 0)]


def test_anomaly_scores_match_reference_squared_mahalanobis_distances(spark, data_dir):
    window_counts = reference_window_counts(data_dir)
    vectors = np.log1p(
        [[counts[level] for level in LEVELS] for counts in window_counts.values()]
    )
    centred = vectors - vectors.mean(axis=0)
    precision = np.linalg.inv(np.cov(vectors.T, bias=True) + 0.001 * np.eye(4))
    expected = [
        (*key, float(vector @ precision @ vector))
        for key, vector in zip(window_counts, centred)
    ]
    assert_rows_equal(learned.score_unusual_intervals(spark, data_dir), expected)


def test_recovers_templates_with_word_like_variables(spark):
    rng = random.Random(0)
    template_by_format = {
        "opened {store} for session {id}": "opened <*> for session <*>",
        "{store} is {small} percent full": "<*> is <*> percent full",
        "http2 link {id} {store} lost": "http2 link <*> lost",
        "health probe passed": "health probe passed <*>",
        "health probe passed {id}": "health probe passed <*>",
    }
    expected, labelled_messages = [], []
    for message_format in rng.choices(list(template_by_format), k=1500):
        store = rng.choice(["atlas", "basket", "ledger", "parcel"])
        token = "".join(rng.choices("abcdefgh", k=9))
        labelled_messages.append(
            (
                "INFO",
                message_format.format(store=store, id=token, small=rng.randrange(8)),
            )
        )
        expected.append(template_by_format[message_format])
    tokenized_df = template_miner.tokenize_messages(
        make_messages_df(spark, *labelled_messages)
    )
    assigned_df = template_miner.assign_templates(
        tokenized_df, template_miner.fit_template_model(tokenized_df)
    )
    assert [
        row.template for row in assigned_df.orderBy("byte_offset").collect()
    ] == expected


def test_preserves_rare_template_among_many_other_lines(spark, many_tasks):
    rare_message = format_string("certificate for peer%d expires soon", "id")
    common_message = format_string(
        " ".join(f"word{n}" for n in range(50)) + " r%d", "id"
    )
    words = split(when(col("id") < 12, rare_message).otherwise(common_message), " ")
    tokenized_df = (
        spark.range(15_000)
        .select(lit(1), "id", words)
        .toDF("file_id", "byte_offset", "words")
    )
    assigned_df = template_miner.assign_templates(
        tokenized_df, template_miner.fit_template_model(tokenized_df)
    )
    assert_rows_equal(
        assigned_df.filter("byte_offset < 12").select("template"),
        [("certificate for <*> expires soon",)] * 12,
    )


@pytest.mark.parametrize("n_common", [0, 2, 1_000])
def test_preserves_constant_token_positions_regardless_of_frequency(
    spark, many_tasks, monkeypatch, n_common
):
    monkeypatch.setattr(template_miner, "_MAX_COMMON_WORDS", n_common)
    vocabulary = ["it's", "C:\\logs", "${home}", "größe", "full"]
    cases = {
        "it's C:\\logs 7 8 full full": "it's C:\\logs <*> full full",
        "9 <*> ${home} it's 7": "<*> ${home} it's <*>",
        "größe grosse full Full": "größe <*> full <*>",
        "7 8": "<*>",
        "": "",
    }
    vocabulary_df = make_df(
        spark,
        [(word, 9 - n) for n, word in enumerate(vocabulary)],
        "word STRING, count BIGINT",
    )
    model = template_miner.TemplateModel(
        vocabulary_df, make_df(spark, [], "template STRING, count BIGINT")
    )
    rows = [(None, n // 2, text.split()) for n, text in enumerate(cases)]
    tokenized_df = make_df(
        spark, rows, "file_id BIGINT, byte_offset BIGINT, words ARRAY<STRING>"
    )
    assigned_df = template_miner.assign_templates(tokenized_df, model).drop(
        "template_id"
    )
    assert_rows_equal(
        assigned_df,
        [(None, n // 2, template) for n, template in enumerate(cases.values())],
    )


def test_models_log_fallback_on_empty_training_data(spark, caplog):
    empty_df = make_entries_df(spark, [])
    level_classifier.fit_level_classifier(empty_df)
    incident_detector.IncidentDetector.fit(
        empty_df.withColumn("in_incident", lit(False))
    )
    assert (
        "always answers INFO" in caplog.text
        and "just ranks by ERROR count" in caplog.text
    )


def test_assigns_one_matching_template_per_entry(spark, data_dir):
    line_by_key = {
        (row.file_id, row.byte_offset): row.line
        for row, _ in reference_entries(data_dir)
    }
    rows = learned.learn_message_templates(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(line_by_key)
    assert (
        len({row.template_id for row in rows})
        == len({row.template for row in rows})
        < len(rows) / 10
    )
    for row in rows:
        words = iter(line_by_key[row[:2]].split(" "))
        assert all(
            word in words for word in row.template.split(" ") if word not in ("<*>", "")
        )
