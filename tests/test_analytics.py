"""Test the analytics against brute-force results, holdout data, and synthetic series with known components."""

from collections import defaultdict
from datetime import date
from fractions import Fraction
from statistics import mean, variance

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from obsmart.analytics import (
    aliases,
    clusters,
    forecast,
    frequency,
    peers,
    seasonal,
    spikes,
)
from obsmart.schemas import DIM_SERIES, FACTS
from obsmart.sources.tables import read_tables
from tests.rows import create_df, collect_sorted

START = date(2022, 7, 1)


@pytest.fixture(scope="module")
def sample(spark, data_root):
    """Load the series dimension and fact table from the largest sample dataset."""
    return read_tables(spark, str(data_root / "sf0.1"), DIM_SERIES, FACTS)


def make_fact_rows(series_id, values, start=START, step="ME"):
    """Build fact rows for consecutive period-end dates (monthly by default)."""
    period_ends = pd.date_range(start, periods=len(values), freq=step).date
    return [
        (series_id, end, value) for end, value in zip(period_ends, values, strict=True)
    ]


def pivot_monthly_values(facts_df, start, months) -> pd.DataFrame:
    """Pivot month-end values to one row per series, dropping series with any missing month."""
    facts_pdf = (
        facts_df.dropna(subset=["value"]).toArrow().to_pandas().sort_values("date_id")
    )
    facts_pdf["month"] = pd.PeriodIndex(facts_pdf["date_id"], freq="M")
    monthly_pdf = (
        facts_pdf.groupby(["series_id", "month"])["value"]
        .last()
        .astype(float)
        .unstack()
    )
    return monthly_pdf.reindex(
        columns=pd.period_range(start, periods=months, freq="M")
    ).dropna()


def assert_near_best_peers(facts_df, **options):
    diffs_pdf = (
        pivot_monthly_values(facts_df, START, 24).diff(axis=1).iloc[:, 1:].round(6)
    )
    diffs_pdf = diffs_pdf[diffs_pdf.nunique(axis=1) > 1]
    correlations = np.corrcoef(diffs_pdf)
    np.fill_diagonal(correlations, -np.inf)

    result = (
        peers.nearest_peers(facts_df, START, **options)
        .toPandas()
        .sort_values("series_id")
    )
    assert list(result["series_id"]) == list(diffs_pdf.index)
    exact_correlations = correlations[
        np.arange(len(diffs_pdf)), diffs_pdf.index.get_indexer(result["peer_id"])
    ]
    np.testing.assert_allclose(result["correlation"], exact_correlations, atol=1e-6)
    assert np.mean(exact_correlations >= correlations.max(axis=1) - 0.05) >= 0.9


def test_nearest_peers_approximate_brute_force_on_sample(sample):
    assert_near_best_peers(sample[1])


def test_nearest_peers_handle_many_duplicates_with_small_blocks(spark):
    walks = np.random.default_rng(1).normal(size=(400, 24)).cumsum(axis=1).round(3)
    series = [*walks, *[walks[0]] * 200, range(24), [5] * 24, [*walks[1][:23], None]]
    rows = [
        row
        for i, values in enumerate(series)
        for row in make_fact_rows(f"S{i}", values)
    ]
    assert_near_best_peers(create_df(spark, FACTS, rows), block_rows=16)


def test_single_series_has_no_peer_and_two_series_are_mutual_peers(spark):
    alternating_rows = make_fact_rows("A", [0, 1] * 12)
    assert (
        collect_sorted(
            peers.nearest_peers(create_df(spark, FACTS, alternating_rows), START)
        )
        == []
    )
    assert_near_best_peers(
        create_df(spark, FACTS, alternating_rows + make_fact_rows("B", [1, 0] * 12))
    )


def test_clustering_assigns_series_to_nearest_centroid(sample):
    monthly_pdf = pivot_monthly_values(sample[1], START, 24)
    monthly_pdf = monthly_pdf[monthly_pdf.nunique(axis=1) > 1]
    z_scores = monthly_pdf.sub(monthly_pdf.mean(axis=1), axis=0).div(
        monthly_pdf.std(axis=1, ddof=0), axis=0
    )

    result = (
        clusters.cluster_by_shape(sample[1], START)
        .toPandas()
        .set_index("series_id")
        .sort_index()
    )
    assert list(result.index) == list(z_scores.index)
    centroids = z_scores.groupby(result["cluster_id"]).mean()
    assert list(centroids.index) == list(range(8))
    distances = np.linalg.norm(
        z_scores.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    np.testing.assert_allclose(
        result["distance"],
        distances[np.arange(len(result)), result["cluster_id"]],
        atol=1e-6,
    )
    assert np.mean(result["distance"] <= distances.min(axis=1) + 1e-6) >= 0.99


@pytest.mark.parametrize("shapes", [1, 3, 8])
def test_each_shape_gets_own_cluster_regardless_of_level_and_scale(spark, shapes):
    variants = {
        (peak, scale)
        for peak in range(shapes)
        for scale in range(1, 200 if peak == 0 else 3)
    }
    rows = [
        row
        for peak, scale in variants
        for row in make_fact_rows(
            f"{peak}-{scale}", [scale * (7 + (month == peak)) for month in range(24)]
        )
    ]
    result = collect_sorted(
        clusters.cluster_by_shape(
            create_df(spark, FACTS, rows + make_fact_rows("flat", [3] * 24)), START
        )
    )
    assert len(result) == len(variants)
    assert sorted(
        cluster
        for _, cluster in {(series_id[0], cluster) for series_id, cluster, _ in result}
    ) == list(range(shapes))
    assert max(distance for *_, distance in result) < 1e-6


def test_refine_clusters_reseeds_empty_cluster_and_reassigns_series(spark):
    points = [0.0, 1.0, 10.0, 11.0, 100.0, 101.0]
    vectors_df = spark.createDataFrame(
        [(f"{point:05}", [point]) for point in points], ["series_id", "vector"]
    )
    result = collect_sorted(
        clusters.refine_clusters(vectors_df, [[0.0], [1.0], [-500.0]], clusters=3)
    )
    assignments = [cluster for _, cluster, _ in result]
    assert assignments[::2] == assignments[1::2]
    assert set(assignments) == {0, 1, 2}
    assert [distance for *_, distance in result] == pytest.approx([0.5] * 6)


def brute_force_aliases(dim_series_df, facts_df):
    catalogue = collect_sorted(dim_series_df)
    histories = defaultdict(set)
    ids_by_match_key = defaultdict(list)
    for series_id, date_id, value in collect_sorted(
        facts_df.dropna(subset=["value"]), "series_id", "date_id", "value"
    ):
        histories[series_id].add((date_id, value))
    for series_id, name, source, *_ in catalogue:
        if name.strip(" ").lower() not in ("", "(pending)"):
            ids_by_match_key[source, name.strip(" ").lower()].append(series_id)
        if (
            len(histories[series_id]) >= 12
            and len({value for _, value in histories[series_id]}) > 1
        ):
            ids_by_match_key[frozenset(histories[series_id])].append(series_id)
    groups = {series_id: {series_id} for series_id, *_ in catalogue}
    for series_ids in ids_by_match_key.values():
        merged = set().union(*[groups[series_id] for series_id in series_ids])
        groups.update(dict.fromkeys(merged, merged))
    return [(series_id, min(group), len(group)) for series_id, group in groups.items()]


def test_alias_groups_match_brute_force_on_sample(sample):
    assert collect_sorted(aliases.find_alias_groups(*sample)) == brute_force_aliases(
        *sample
    )


def test_alias_groups_are_transitive_and_ignore_uninformative_matches(spark):
    chain = [
        (f"C{i}", f" Name {i // 2}" if i % 2 else f"NAME {i // 2}") for i in range(80)
    ]
    uninformative = {"flat": [1] * 12, "short": [*range(11), None]}
    catalogue = [(series_id, name, "Bank") for series_id, name in chain] + [
        ("elsewhere", "Name 0", "Office")
    ]
    catalogue += [
        (f"{kind}{i}", name, "Bank")
        for kind in uninformative
        for i, name in enumerate([" ", "(Pending)"])
    ]
    rows = [
        row
        for i in range(80)
        for row in make_fact_rows(f"C{i}", [*range(11), (i + 1) // 2])
    ]
    rows += [
        row
        for kind, values in uninformative.items()
        for i in (0, 1)
        for row in make_fact_rows(f"{kind}{i}", values)
    ]
    tables = create_df(spark, DIM_SERIES, catalogue), create_df(
        spark, FACTS, rows + make_fact_rows("A0", [*range(11), 0])
    )

    result = collect_sorted(aliases.find_alias_groups(*tables))
    assert result == brute_force_aliases(*tables)
    assert {size for *_, size in result} == {1, 80}


def brute_force_spikes(facts_df):
    series, removed = defaultdict(dict), []
    for series_id, date_id, value in collect_sorted(
        facts_df.dropna(subset=["value"]), "series_id", "date_id", "value"
    ):
        series[series_id][date_id] = Fraction(value)
    for series_id, values in series.items():
        for round_no in range(1, len(values)):
            mean_value, squared_threshold = mean(values.values()), 16 * variance(
                values.values()
            )
            outlier_dates = [
                date_id
                for date_id, value in values.items()
                if (value - mean_value) ** 2 > squared_threshold
            ]
            removed += [
                (series_id, date_id, values.pop(date_id), round_no)
                for date_id in outlier_dates
            ]
            if not outlier_dates:
                break
    return sorted(removed)


def test_spikes_match_brute_force_on_sample(sample):
    assert collect_sorted(spikes.detect_spikes(sample[1])) == brute_force_spikes(
        sample[1]
    )


def test_spikes_masked_by_larger_outliers_are_detected_in_later_rounds(spark):
    series = {
        "nested": [*[0, 0.001] * 20, *[(-10) ** power for power in range(12)], None],
        "on the limit": [*[0] * 31, 4, -4],
        "huge level": [*["999999999999.000001"] * 30, "999999999999.000002"],
        "constant": [5] * 30,
        "alone": [5],
    }
    facts_df = create_df(
        spark,
        FACTS,
        [
            row
            for series_id, values in series.items()
            for row in make_fact_rows(series_id, values)
        ],
    )
    result = collect_sorted(spikes.detect_spikes(facts_df))
    assert result == brute_force_spikes(facts_df)
    assert max(round_no for *_, round_no in result) == 12


def test_forecasts_beat_naive_baseline_without_holdout_leakage(sample):
    facts_df, start = sample[1], date(2021, 1, 1)
    monthly_pdf = pivot_monthly_values(facts_df, start, 42)
    result = pd.DataFrame(collect_sorted(forecast.backtest(facts_df, start)))
    actual, naive, predicted = (
        result[column].to_numpy(float).reshape(-1, 6) for column in (2, 3, 4)
    )
    np.testing.assert_array_equal(actual, monthly_pdf.iloc[:, 36:])
    np.testing.assert_array_equal(naive[:, 0], monthly_pdf.iloc[:, 35])
    errors = np.abs(predicted - actual).sum(axis=1)
    naive_errors = np.abs(naive - actual).sum(axis=1)
    assert (
        np.minimum(errors[naive_errors > 0] / naive_errors[naive_errors > 0], 2).mean()
        <= 0.98
    )

    perturbed_df = facts_df.withColumn(
        "value", expr("if(year(date_id) < 2024, value, -value)")
    )
    perturbed_result = pd.DataFrame(
        collect_sorted(forecast.backtest(perturbed_df, start))
    )
    np.testing.assert_array_equal(perturbed_result[4], result[4])


def test_forecasts_extrapolate_constant_and_linear_series(spark):
    facts_df = create_df(
        spark,
        FACTS,
        make_fact_rows("flat", [0] * 42) + make_fact_rows("line", range(42)),
    )
    result = forecast.backtest(facts_df, START).toPandas()
    np.testing.assert_allclose(
        result["forecast"], result["actual"].astype(float), atol=1e-3
    )
    with pytest.raises(ValueError, match="months known"):
        forecast.backtest(facts_df, START, known_months=24)


def test_inferred_frequencies_match_catalogue(sample):
    result = frequency.infer_frequencies(*sample).toPandas()
    counts_df = sample[1].groupBy("series_id").count().where("count >= 3")
    assert sorted(
        zip(result["series_id"], result["observations"], strict=True)
    ) == collect_sorted(counts_df)
    assert set(result["predicted"]) == set(frequency.FREQUENCIES)
    labelled = result.dropna()
    assert (labelled["predicted"] == labelled["declared"]).mean() >= 0.9


def test_frequency_inference_has_no_label_leakage(spark):
    facts_df = create_df(
        spark,
        FACTS,
        make_fact_rows("odd", [None] * 9, step="W") + make_fact_rows("other", [1] * 9),
    )
    predictions = set()
    for declared in ("weekly", "annual", None):
        catalogue = [
            ("odd", "Odd", "Bank", None, declared),
            ("other", "Other", "Bank", None, " Monthly"),
        ]
        result_df = frequency.infer_frequencies(
            create_df(spark, DIM_SERIES, catalogue), facts_df
        )
        predictions.add(collect_sorted(result_df, "series_id", "predicted")[0])
    assert len(predictions) == 1


def test_decompose_recovers_known_components(spark):
    months, quarters = np.arange(72), np.arange(24)
    seasonal_offsets = 5 * np.sin(months * np.pi / 6)
    seasonal_factors = np.array([0.8, 1.1, 1.3, 0.8])[quarters % 4]
    rows = [
        *make_fact_rows(
            "additive", np.where(months == 30, None, months - 20 + seasonal_offsets)
        ),
        *make_fact_rows(
            "multiplicative", (100 + 10 * quarters) * seasonal_factors, step="QE"
        ),
        *make_fact_rows("none", range(14)),
        *make_fact_rows("daily", range(900), step="D"),
    ]
    frequencies = {
        "additive": "Monthly ",
        "multiplicative": "quarterly",
        "none": "monthly",
        "daily": "daily",
    }
    catalogue = [
        (series_id, series_id, "Bank", None, declared)
        for series_id, declared in frequencies.items()
    ]
    result = seasonal.decompose(
        create_df(spark, DIM_SERIES, catalogue), create_df(spark, FACTS, rows)
    ).toPandas()

    assert (result["method"] == result["series_id"]).all()
    components = {
        series_id: group.sort_values("date_id")
        for series_id, group in result.groupby("series_id")
    }
    np.testing.assert_allclose(
        components["additive"]["seasonal"], np.delete(seasonal_offsets, 30), atol=1e-4
    )
    np.testing.assert_allclose(
        components["additive"]["adjusted_change"].dropna(), [1] * 69, atol=1e-4
    )
    np.testing.assert_allclose(
        components["multiplicative"]["trend"], 100 + 10 * quarters, rtol=0.02
    )
    np.testing.assert_allclose(components["none"]["trend"], range(14), atol=1e-9)


def test_seasonality_detection_ignores_random_walks_and_tolerates_outlier(spark):
    walks = 100 + np.random.default_rng(1).normal(size=(100, 96)).cumsum(axis=1)
    seasonal_offsets = 4 * np.sin(np.arange(96) * np.pi / 6)
    series = {f"walk {i}": values for i, values in enumerate(walks)}
    series |= {
        "flat": [4.5] * 96,
        "slipped": (walks[0] + seasonal_offsets)
        * np.where(np.arange(96) == 40, 100, 1),
    }
    dim_series_df = create_df(
        spark,
        DIM_SERIES,
        [(series_id, series_id, "Bank", None, "monthly") for series_id in series],
    )
    facts_df = create_df(
        spark,
        FACTS,
        [
            row
            for series_id, values in series.items()
            for row in make_fact_rows(series_id, values)
        ],
    )
    result = (
        seasonal.decompose(dim_series_df, facts_df)
        .toPandas()
        .sort_values("date_id")
        .set_index("series_id")
    )

    is_nonseasonal = result["seasonal"].eq(0).groupby("series_id").all()
    assert is_nonseasonal["flat"]
    assert is_nonseasonal.mean() >= 0.9
    np.testing.assert_allclose(
        result.loc["slipped", "seasonal"][:12], seasonal_offsets[:12], atol=1.5
    )


def test_decomposed_components_sum_to_observed_values_on_sample(sample):
    result = seasonal.decompose(*sample).toArrow().to_pandas()
    assert not result.duplicated(["series_id", "date_id"]).any()
    total = result["trend"] + result["seasonal"] + result["remainder"]
    np.testing.assert_allclose(
        total, result["value"].astype(float), rtol=1e-9, atol=1e-6, equal_nan=False
    )
