import math

import pytest

from holdfast.errors import HoldfastError, TooManyRowsError
from holdfast.functions.features import MODEL_FEATURES, feature_names
from holdfast.operators import encoding
from holdfast.operators.features import align_columns, drop_non_features, feature_table
from holdfast.plans.features import build_feature_table, encode_with_fitted_levels
from holdfast.schema import INPUTS
from holdfast.sources.feature_store import FeatureStore
from holdfast.sources.folder import Folder
from holdfast.sources.tables import create_small_df
from tests.odd_data import VALID_CUSTOMER
from tests.support import (
    SimulatedCrash,
    create_input_df,
    inject_write_failure,
    read_parquet_output,
    write_tables,
)


def records(*overrides: dict) -> list[dict]:
    return [
        {"row_no": i, **VALID_CUSTOMER, **override}
        for i, override in enumerate(overrides)
    ]


def compute_features(spark, *overrides: dict) -> list:
    return feature_table(
        create_input_df(spark, "churn_records", records(*overrides))
    ).collect()


def test_age_group_upper_bounds_are_inclusive(spark):
    groups = {
        None: "",
        18: "",
        30: "",
        31: "31_45",
        45: "31_45",
        46: "46_60",
        60: "46_60",
        100: "60_plus",
        101: "",
    }
    rows = compute_features(spark, *[{"age": age} for age in groups])
    active = [
        [name for name in MODEL_FEATURES if name.startswith("age_group") and row[name]]
        for row in rows
    ]
    assert active == [
        [f"age_group_{group}"] if group else [] for group in groups.values()
    ]


def test_balance_features(spark):
    expected = {
        (100.0, 49.0): (100.0, 0, 2.0),
        (100.0, 0.0): (100.0, 0, 100.0),
        (100.0, -1.0): (100.0, 0, None),
        (100.0, math.inf): (100.0, 0, None),
        (-0.0, 9.0): (0.0, 1, 0.0),
        (math.nan, 9.0): (None, 0, None),
        (None, 9.0): (None, 0, None),
    }
    rows = compute_features(
        spark,
        *[
            {"balance": balance, "estimated_salary": salary}
            for balance, salary in expected
        ],
    )
    assert [
        (row.balance, row.has_zero_balance, row.balance_salary_ratio) for row in rows
    ] == list(expected.values())


def test_single_row_features_match_batch_features(spark):
    countries = [{"geography": name} for name in ("France", "Germany", "Spain")]
    batch_features = [row[1:] for row in compute_features(spark, *countries)]
    assert batch_features == [
        compute_features(spark, country)[0][1:] for country in countries
    ]
    assert len(set(batch_features)) == len(countries)


def test_align_columns_adds_drops_and_reorders_columns_but_preserves_nulls(spark):
    df = create_small_df(
        spark, [(7, 42, None, "x")], "id int, age int, balance double, remark string"
    )
    aligned = align_columns(
        df, ["balance", "geography_spain", "age"], keep=["id"]
    ).first()
    assert list(aligned.asDict().items()) == [
        ("id", 7),
        ("balance", None),
        ("geography_spain", 0),
        ("age", 42),
    ]


def test_drops_identifier_and_target_leakage_columns_if_present(spark):
    records_df = create_input_df(spark, "churn_records", [])
    assert set(drop_non_features(records_df).columns) == {*INPUTS, "exited"}
    assert (
        drop_non_features(records_df.drop("surname", "complain")).columns
        == drop_non_features(records_df).columns
    )


def test_rebuild_overwrites_feature_table_and_feature_list(spark, tmp_path):
    first_dir = write_tables(tmp_path / "first", churn_records=records({}, {}, {}))
    second_dir = write_tables(
        tmp_path / "second",
        churn_records=records({"geography": "Austria"}, {"geography": "Peru"}),
    )
    store = FeatureStore(Folder(spark, str(tmp_path / "out")))

    build_feature_table(spark, first_dir, store.folder.path)
    assert store.feature_list() == list(MODEL_FEATURES)

    build_feature_table(spark, second_dir, store.folder.path, learn_levels=True)
    assert store.feature_list()[12:] == [
        "geography_peru",
        "age_group_31_45",
        "age_group_46_60",
        "age_group_60_plus",
    ]
    assert store.read().columns == ["row_no", *store.feature_list(), "exited"]
    assert sorted(store.read().select("row_no", "geography_peru").collect()) == [
        (0, 0),
        (1, 1),
    ]


def test_rejects_partially_overwritten_feature_table(
    spark, odd_dir, tmp_path, monkeypatch
):
    build_feature_table(spark, odd_dir, tmp_path)
    inject_write_failure(monkeypatch, "/features")
    with pytest.raises(SimulatedCrash):
        build_feature_table(spark, odd_dir, tmp_path)
    with pytest.raises(HoldfastError, match="no completely written feature table"):
        FeatureStore(Folder(spark, str(tmp_path))).feature_list()


def test_levels_that_differ_only_in_case_or_punctuation_get_distinct_names():
    levels = {
        "geography": ["", "Peru", "peru", "Peru ", "Peru!", "peru__3", "秘鲁", "ペルー"]
    }
    indicators = feature_names(levels)[12:]
    assert len(set(indicators)) == 7
    assert all(name.isidentifier() and name.islower() for name in indicators)


def test_rejects_vocabulary_exceeding_max_levels(spark, monkeypatch):
    monkeypatch.setattr(encoding, "MAX_LEVELS", 10)
    records_df = create_input_df(
        spark, "churn_records", records(*[{"geography": str(i)} for i in range(10)])
    )
    with pytest.raises(TooManyRowsError):
        encoding.collect_levels(encoding.fit_levels(records_df))


def active_feature_names(output_dir) -> dict[int, list[str]]:
    """Map each encoded request's ID to the names of its active one-hot features, using the saved feature list."""
    names = {
        row["feature_no"]: row["feature_name"]
        for row in read_parquet_output(output_dir / "feature_list").to_pylist()
    }
    assert [names[feature_no] for feature_no in range(1, 13)] == list(
        MODEL_FEATURES[:12]
    )
    requests = read_parquet_output(output_dir / "encoded_requests").to_pylist()
    return {
        request["request_id"]: [
            names[feature_no] for feature_no in request["indicators"]
        ]
        for request in requests
    }


@pytest.mark.parametrize("n_levels", [10, 2000])
def test_indicator_indices_match_saved_feature_list(spark, tmp_path, n_levels):
    countries = [
        "France",
        "Germany",
        "germany",
        *(f"land {i}" for i in range(n_levels - 3)),
    ]
    requests = [
        {"request_id": i, "geography": name, "age": 50}
        for i, name in enumerate(countries)
    ]
    churn_records = records(*[{"geography": name} for name in countries])
    encode_with_fitted_levels(
        spark,
        write_tables(tmp_path, churn_records=churn_records, form_requests=requests),
        tmp_path,
    )
    expected = {
        i: [f"geography_{name}", "age_group_46-60"] for i, name in enumerate(countries)
    }
    assert active_feature_names(tmp_path) == expected | {0: ["age_group_46-60"]}


def test_encodes_only_requested_columns_and_skips_missing_ones(spark, tmp_path):
    churn_records = records({}, {"tenure": 7, "gender": "Male"})
    requests = [{"request_id": 1, "tenure": 7, "gender": "Male"}]
    data_dir = write_tables(
        tmp_path, churn_records=churn_records, form_requests=requests
    )
    encode_with_fitted_levels(spark, data_dir, tmp_path, ["branch", "tenure"])
    assert active_feature_names(tmp_path) == {1: ["tenure_7"]}
