import pytest

from purser.operators import preprocessing
from purser.operators.preprocessing import Preprocessor, impute_mode
from purser.schemas import Roles
from tests.support import NAN, assert_same_rows, create_df

ROLES = Roles(
    "id",
    "label",
    categorical=("colour", "code"),
    numeric=("size", "unknown"),
    binary=("flag",),
)
SCHEMA = (
    "id string, colour string, code string, size double, unknown double, flag string"
)
# U+FF5E sorts before U+1D538 by code point, but after it in UTF-16.
TRAINING_ROWS = [
    ("a", "𝔸", "2", 5.0, None, "1"),
    ("b", "～", "10", 5.0, NAN, "0"),
    ("c", "", "2", 2.0, None, None),
    ("d", None, "2", 2.0, None, "0"),
    ("e", "missing", "2", NAN, None, "0"),
]


def test_impute_mode_ignores_missing_values_and_breaks_ties_by_lowest_value(spark):
    train_df = create_df(
        spark,
        "x double, y double",
        [(x, None) for x in (5.0, 5.0, 2.0, 2.0, 9.0, None, NAN, NAN, NAN)],
    )
    missing_df = create_df(
        spark, "x double, y double", [(NAN, NAN), (None, 1.0), (0.0, None)]
    )
    assert_same_rows(
        impute_mode(missing_df, ["x", "y"], learn_from=train_df),
        [(2.0, None), (2.0, 1.0), (0.0, None)],
    )


@pytest.mark.parametrize("max_inline", [1000, 2], ids=["inline", "joined"])
def test_encoding_after_save_and_load(spark, warehouse, monkeypatch, max_inline):
    monkeypatch.setattr(preprocessing, "MAX_INLINE_CATEGORIES", max_inline)
    warehouse.overwrite(
        Preprocessor.fit(create_df(spark, SCHEMA, TRAINING_ROWS), ROLES).slots, "fitted"
    )
    preprocessor = Preprocessor(ROLES, warehouse.read("fitted"))
    assert_same_rows(
        preprocessor.vocabulary,
        [
            ("colour", "", 0, 1),
            ("colour", "missing", 1, 2),
            ("colour", "～", 2, 1),
            ("colour", "𝔸", 3, 1),
            ("code", "10", 4, 1),
            ("code", "2", 5, 4),
        ],
    )
    df = create_df(
        spark,
        SCHEMA,
        [("p", "", "10", NAN, None, "1"), ("q", "new", None, 0.0, -3.0, None)],
    )
    assert_same_rows(
        preprocessor.encode(df, ["id"]),
        [("p", 9, [0, 4, 6, 8], [1.0, 1.0, 2.0, 1.0], 0), ("q", 9, [7], [-3.0], 2)],
    )
    assert {
        row.id: row.features.toArray().tolist()
        for row in preprocessor.vectors(df, ["id"]).collect()
    } == {
        "p": [1, 0, 0, 0, 1, 0, 2, 0, 1],
        "q": [0, 0, 0, 0, 0, 0, 0, -3, 0],
    }
    assert preprocessor.describe([3])[3].category == "𝔸"


def test_empty_training_set_encodes_only_numeric_and_binary_features(spark):
    preprocessor = Preprocessor.fit(create_df(spark, SCHEMA, []), ROLES)
    assert_same_rows(
        preprocessor.encode(create_df(spark, SCHEMA, TRAINING_ROWS[:1])),
        [(3, [0, 2], [5.0, 1.0], 2)],
    )
