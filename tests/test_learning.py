"""Test the ML jobs against reference implementations and held-out rows. Descriptions and addresses are synthetic."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from tests.support import create_df, rows, values
from tidystar.catalog import QUERIES
from tidystar.jobs.crime import categories, model, places
from tidystar.jobs.social import learning
from tidystar.jobs.social.reports import match_countries
from tidystar.jobs.traffic import severity
from tidystar.jobs.traffic.model import get_primary_reports
from tidystar.models.crime import CRIME_INCIDENTS, LOCATION
from tidystar.models.social import SOCIAL_SURVEY
from tidystar.models.traffic import TRAFFIC_CRASHES
from tidystar.plans.workspace import materialize
from tidystar.sources.tables import load

pytestmark = pytest.mark.usefixtures("checked_writes")


def test_imputed_hours_match_reference_least_squares_fit(spark, either_dir):
    answers_pdf = (
        pd.read_parquet(f"{either_dir}/social_survey.parquet")
        .set_index("row_id")
        .sort_index()
    )
    hours = (
        answers_pdf[[*learning.PREDICTORS, learning.TARGET]]
        .where(lambda h: (h >= 0) & (h <= 24))
        .assign(one=1.0)
    )
    train_pdf = hours.dropna()
    feature_cols = [*learning.PREDICTORS, "one"]
    weights = np.linalg.lstsq(train_pdf[feature_cols], train_pdf[learning.TARGET])[0]
    expected = hours[learning.TARGET].fillna(
        (hours[feature_cols].fillna(train_pdf.mean()) @ weights).clip(0, 24)
    )
    _, actual, imputed = zip(
        *rows(QUERIES["survey_impute_social_time"](spark, either_dir))
    )
    assert actual == pytest.approx(tuple(expected)) and imputed == tuple(
        hours[learning.TARGET].isna()
    )


@pytest.mark.parametrize(
    "last_predictor",
    [lambda n: 0.1, lambda n: 0.1 * n + 0.3],
    ids=["constant", "collinear"],
)
def test_rank_deficient_fit_falls_back_to_mean_imputation(spark, last_predictor):
    points = [
        (float(n), n * n % 7 * 1.0, n % 3 * 1.0, last_predictor(n), n + 1.0)
        for n in range(9)
    ]
    train_rows = (
        dict(zip((*learning.PREDICTORS, learning.TARGET), point)) for point in points
    )
    answers_df = create_df(
        spark,
        SOCIAL_SURVEY,
        *train_rows,
        {learning.TARGET: 25.0, "daily_messaging_hrs": 20.0},
    )
    assert values(
        learning.impute_social_time(answers_df).where("imputed"), "social_hrs"
    ) == [pytest.approx(5.0)]


def test_imputation_returns_null_without_training_rows(spark):
    answers_df = create_df(
        spark, SOCIAL_SURVEY, {learning.TARGET: float("nan")}, {learning.TARGET: 2.0}
    )
    assert rows(learning.impute_social_time(answers_df), "social_hrs", "imputed") == [
        (None, True),
        (2.0, False),
    ]


def best_reference_cost(points: np.ndarray, n_init: int = 30) -> float:
    rng, costs = np.random.default_rng(1), []
    for _ in range(n_init):
        centroids = rng.choice(points, 5, replace=False)
        for _ in range(40):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [
                    points[labels == cluster].mean(axis=0)
                    for cluster in np.unique(labels)
                ]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def test_segments_are_converged_near_optimal_and_reproducible(spark, either_dir, store):
    answers_df = load(spark, either_dir, SOCIAL_SURVEY)
    segmented_df = learning.segment_respondents(store, answers_df.repartition(7))
    result = segmented_df.select(
        "segment_id", "centre_distance", *learning.SEGMENT_FEATURES
    ).toPandas()
    points = result[list(learning.SEGMENT_FEATURES)].to_numpy()
    groups = result.groupby("segment_id")
    centroids = groups[list(learning.SEGMENT_FEATURES)].mean().to_numpy()
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert result.centre_distance.to_numpy() == pytest.approx(
        distances[result.index, result.segment_id - 1]
    )
    assert (distances.argmin(axis=1) + 1 == result.segment_id).mean() >= 0.99
    assert (result.centre_distance**2).sum() <= 1.02 * best_reference_cost(points)
    assert np.array(rows(store.read(learning.SEGMENTS))) == pytest.approx(
        np.c_[range(1, 6), centroids, groups.size()]
    )
    rerun_df = QUERIES["survey_usage_segments"](spark, either_dir)
    assert rows(rerun_df) == rows(segmented_df, *rerun_df.columns)


@pytest.mark.parametrize(
    "hours, segments",
    [
        ([], 0),
        ([3.0] * 4, 1),
        ([1.0, 1.0, 2.0, 9.0], 3),
        ([1.0, 1.001, 1.002, 1.003, 1.004, 1.005, 24.0], 5),
    ],
)
def test_segment_count_is_distinct_point_count_capped_at_five(
    spark, store, hours, segments
):
    answers_df = create_df(
        spark,
        SOCIAL_SURVEY,
        *(dict.fromkeys(learning.SEGMENT_FEATURES, h) for h in [*hours, -1.0, None]),
    )
    segment_ids = values(learning.segment_respondents(store, answers_df), "segment_id")
    assert len(segment_ids) == len(hours) and set(segment_ids) == set(
        range(1, segments + 1)
    )


def test_severity_scores_match_reference_newton_solver(spark, either_dir):
    cases_pdf = (
        get_primary_reports(load(spark, either_dir, TRAFFIC_CRASHES))
        .orderBy("case_id")
        .toPandas()
    )
    features = (
        pd.get_dummies(cases_pdf[list(severity.CONDITIONS)], dummy_na=True)
        .assign(one=1)
        .to_numpy(float)
    )
    has_label = cases_pdf.collision_severity.notna().to_numpy()
    x = features[has_label]
    y = cases_pdf.collision_severity.isin(["Severe", "Fatal"]).to_numpy()[has_label]
    weights = np.zeros(x.shape[1])
    l2_penalty = np.r_[np.full(x.shape[1] - 1, 0.01), 0]
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * (p * (1 - p))) @ x / len(x) + np.diag(l2_penalty)
        weights -= np.linalg.solve(
            hessian, x.T @ (p - y) / len(x) + l2_penalty * weights
        )
    actual = [
        probability
        for *_, probability in rows(QUERIES["crash_severity_model"](spark, either_dir))
    ]
    assert actual == pytest.approx(1 / (1 + np.exp(-features @ weights)), abs=1e-6)


@pytest.mark.parametrize(
    "grades, probability",
    [
        (["Fatal", "Severe"], 1.0),
        (["Minor", "fatal"], 0.0),
        ([], None),
        (["Fatal", "Minor", "Minor", "Minor"], 0.25),
    ],
)
def test_severity_equals_base_rate_without_informative_features(
    spark, grades, probability
):
    train_rows = (
        {"case_id": n, "collision_severity": grade} for n, grade in enumerate(grades)
    )
    reports_df = create_df(
        spark, TRAFFIC_CRASHES, *train_rows, {"case_id": 99, "lighting": "never graded"}
    )
    actual = values(severity.score_severity(reports_df), "severe_probability")
    assert actual == [pytest.approx(probability)] * (len(grades) + 1)


def test_category_imputation_is_accurate_on_held_out_rows(spark, sample_dir):
    reports_df = load(spark, sample_dir, CRIME_INCIDENTS).withColumn(
        "truth", col("category")
    )
    masked_df = reports_df.withColumn(
        "category",
        expr("if(pmod(xxhash64(lower(description)), 5) = 0, NULL, category)"),
    )
    imputed_df = categories.impute_categories(masked_df).where(
        "was_filled AND truth IS NOT NULL"
    )
    assert imputed_df.selectExpr("avg(int(filled_category = truth))").first()[0] > 0.9


def test_accuracy_is_close_to_per_description_majority_baseline(spark, either_dir):
    reports_pdf = pd.read_parquet(f"{either_dir}/crime_incidents.parquet").dropna(
        subset="description"
    )
    result = (
        QUERIES["crime_category_fill"](spark, either_dir)
        .toPandas()
        .merge(reports_pdf, how="outer", on="row_id")
    )
    baseline_correct = (
        reports_pdf.groupby(["description", "category"])
        .size()
        .groupby("description")
        .max()
        .sum()
    )
    assert (
        len(result) == len(reports_pdf)
        and result.predicted_category.isin(reports_pdf.category.dropna()).all()
    )
    assert (
        result.predicted_category == result.category
    ).sum() >= 0.9 * baseline_correct
    assert (
        result.groupby(result.description.str.lower()).predicted_category.nunique() == 1
    ).all()


def create_incidents_df(spark, *pairs):
    return create_df(
        spark,
        CRIME_INCIDENTS,
        *({"description": text, "category": category} for text, category in pairs),
    )


def test_word_features_detect_single_miscategorized_report(spark):
    typical_rows = [("bag taken", "THEFT")] * 30 + [("wall sprayed", "DAMAGE")] * 20
    reports_df = create_incidents_df(
        spark,
        ("bag taken at dusk", "DAMAGE"),
        ("WALL hit", None),
        ("???", None),
        (None, None),
        *typical_rows,
    )
    assert rows(
        categories.find_suspect_categories(reports_df), "row_id", "predicted_category"
    ) == [(1, "THEFT")]
    imputed_df = categories.impute_categories(reports_df).where("was_filled")
    assert rows(imputed_df, "row_id", "filled_category") == [
        (2, "DAMAGE"),
        (3, "THEFT"),
    ]


def test_frequent_words_do_not_override_consistently_categorized_description(spark):
    reports_df = create_incidents_df(
        spark,
        *[("stolen vehicle", "THEFT")] * 5000,
        *[("stolen vehicle recovered", "RECOVERED")] * 50,
    )
    assert rows(categories.find_suspect_categories(reports_df)) == []


def test_prediction_uses_full_description_when_words_are_uninformative(spark):
    reports_df = create_incidents_df(
        spark, *((f"code {n}", "A" if n % 3 else "B") for n in range(30))
    )
    assert (
        categories.impute_categories(reports_df)
        .where("predicted_category != category")
        .count()
        == 0
    )


def test_predicted_category_is_null_without_training_rows(spark):
    assert values(
        categories.impute_categories(create_incidents_df(spark, ("bag taken", None))),
        "predicted_category",
    ) == [None]


def test_fuzzy_merge_deduplicates_variants_and_keeps_distinct_locations(spark):
    base_coords = (30.1, -149.8)
    far_coords = (30.2, -149.8)
    cases = [
        (1, "100 Block of FOLMESFELL TER", "EAST", *base_coords),
        (1, "100 blk Folmesfell Terrace  ", None, *base_coords),
        (1, "100 Block of FOLMSFELL TER", "EAST", 30.10005, -149.8),
        (1, "100 Block of FOLM. TER", "EAST", *base_coords),
        (1, "100 Block of FOLMESFELL TER", "EAST", *reversed(base_coords)),
        (1, "100 Block of FOLMESFELL TER", "EAST", 0.0, 0.0),
        (1, None, "EAST", *base_coords),
        (8, "200 Block of FOLMESFELL TER", "EAST", *base_coords),
        (9, "100 Block of FOLMASFELL TER", "EAST", *far_coords),
        (10, "100 Block of TARVEL TER", "EAST", *base_coords),
        (11, "100 Block of FOLMESFELL TER", "WEST", None, None),
        (12, "ELM ST / OAK AVE", "EAST", *far_coords),
        (12, "OAK AV & ELM ST", "EAST", *far_coords),
        (12, "ELM ST / OAK AVE", "EAST", 90.0, -149.8),
        (15, None, None, None, None),
        (1, "FOLMESFELL TER, 100 Block", "EAST", *base_coords),
        (10, "100 Block of TRAVEL TER", "EAST", 0.0, 0.0),
        (10, "100 Block of ARVEL TER", "EAST", 30.1002, -149.8),
    ]
    records = (
        dict(zip(LOCATION.columns, (n, *case[1:]))) for n, case in enumerate(cases, 1)
    )
    incidents_df = spark.range(-1, len(cases) + 1).selectExpr(
        "id", "greatest(id, 1) AS location_id"
    )
    merged_df = places.merge_locations(
        create_df(spark, LOCATION, *records), incidents_df, "id"
    ).where("id > 0")
    assert rows(merged_df, "original_location_id", "location_id") == [
        (n, case[0]) for n, case in enumerate(cases, 1)
    ]


def test_spelling_variants_are_not_generated_for_locations_without_match_candidates(
    spark, monkeypatch
):
    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    row_counts = []
    monkeypatch.setattr(places, "materialize", materialize_and_count)
    addresses = [f"{number} Block of FOLMESFELL TER" for number in range(300)] + [
        "7 Block of FOLMSFELL TER"
    ]
    records = (
        dict(zip(LOCATION.columns, (n, address, "EAST", 30.1, -149.8)))
        for n, address in enumerate(addresses)
    )
    incidents_df = spark.range(len(addresses)).toDF("location_id")
    assert rows(
        places.find_survivors(create_df(spark, LOCATION, *records), incidents_df)
    ) == [(300, 7)]
    assert max(row_counts) <= len(addresses)


@pytest.mark.parametrize("fill", [model.load_crime_model, model.merge_reports])
def test_location_merge_updates_incident_foreign_keys_and_deletes_duplicates(
    spark, store, fill
):
    addresses = enumerate(["1 Elm Street", "1 ELM ST", "1 ELM ST", "2 OAK ST"])
    fill(
        store,
        create_df(
            spark,
            CRIME_INCIDENTS,
            *({"incident_num": str(n), "address": text} for n, text in addresses),
        ),
    )
    places.merge_stored_locations(store)
    assert rows(store.read("incident"), "incident_id", "location_id") == [
        (1, 2),
        (2, 2),
        (3, 2),
        (4, 3),
    ]
    assert values(store.read(LOCATION), "location_id") == [2, 3]


def test_fuzzy_merge_on_sample_preserves_reports_and_only_merges_nearby_locations(
    spark, sample_dir
):
    reports_pdf = pd.read_parquet(f"{sample_dir}/crime_incidents.parquet")
    merged_pdf = QUERIES["location_fuzzy_merge"](spark, sample_dir).toPandas()
    merged_pdf = merged_pdf.merge(reports_pdf, on="row_id", suffixes=("", "_0"))
    assert len(merged_pdf) == len(reports_pdf) and 0.01 < merged_pdf.moved.mean() < 0.1
    assert set(merged_pdf.location_id).isdisjoint(
        merged_pdf.original_location_id[merged_pdf.moved]
    )
    valid_pdf = merged_pdf[
        merged_pdf.latitude_0.between(29, 31)
        & merged_pdf.longitude_0.between(-151, -149)
    ]
    assert (
        np.hypot(
            valid_pdf.latitude - valid_pdf.latitude_0,
            valid_pdf.longitude - valid_pdf.longitude_0,
        ).max()
        < 0.001
    )
    top_address_pdf = merged_pdf[merged_pdf.address_0 == reports_pdf.address.mode()[0]]
    assert top_address_pdf.location_id.value_counts(normalize=True).iloc[0] > 0.99


@pytest.mark.parametrize(
    "aliases",
    [[("ca ", "India")], [("X", "India"), ("x", "Canada")], [("DE", "Germany")]],
)
def test_ambiguous_country_aliases_are_rejected(spark, aliases):
    with pytest.raises(ValueError):
        match_countries(create_df(spark, SOCIAL_SURVEY), aliases=aliases)
