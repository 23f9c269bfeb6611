"""Table schemas and the role of each feature column in the model."""

from collections.abc import Mapping
from dataclasses import dataclass, field

TREE_NODES_TYPE = (
    "array<struct<tree_no: int, node_no: int, feature: string, category: string, threshold: double, "
    "leaf_value: double>>"
)
TABLE_SCHEMAS = {
    "passenger_tickets": (
        "passenger_id string, ticket string, fare double, cabin string, embarked string, pclass string, parch string"
    ),
    "passenger_demographics": "passenger_id string, full_name string, sex string, age double, sibsp string",
    "passenger_outcomes": "passenger_id string, survived int",
    "csv_lines": "file_id bigint, line_no int, feed string, landed_at timestamp, line_text string",
    "training_runs": (
        "run_id string, experiment string, model_name string, run_status string, started_at timestamp, "
        "ended_at timestamp, artifact_uri string, compare_versions boolean, "
        "params struct<n_estimators: int, max_depth: int>"
    ),
    "run_metrics": "run_id string, metric_name string, metric_value double, logged_at timestamp",
    "run_predictions": "run_id string, passenger_id string, split_name string, survived int, prediction double",
    "model_versions": "model_name string, version_no bigint, run_id string, source_uri string, created_at timestamp",
    "stage_events": (
        "model_name string, version_no bigint, seq bigint, stage string, description string, event_at timestamp"
    ),
    "model_artifacts": f"run_id string, age_fill double, fare_fill double, nodes {TREE_NODES_TYPE}",
    "model_folders": "run_id string, flavor string, folder string",
    "registry_entries": "kind string, name string, created_at timestamp",
    "prediction_log": (
        "model_name string, version_no bigint, batch_date date, attempt_no int, passenger_id string, "
        "prediction double, scored_at timestamp"
    ),
}

FEATURE_COLUMNS = (
    "passenger_id",
    *(
        "fare",
        "embarked",
        "pclass",
        "parch",
        "ticket_chars",
        "cabin_char",
        "cabin_multi",
        "fare_rounded",
    ),
    *(
        "full_name",
        "sex",
        "age",
        "sibsp",
        "name_prefix",
        "name_secondary",
        "name_multiple",
    ),
    "survived",
)

MAIN_MODEL = "survival_main"
FEATURE_TABLE = "passenger_features"
PREDICTIONS_TABLE = "passenger_predictions"


@dataclass(frozen=True)
class Roles:
    """The roles of a feature table's columns in training and scoring. Unlisted columns are ignored.

    ``fill_columns`` overrides the name of the artifact column that stores a numeric feature's
    imputation value. The default name is ``<input>_fill``.
    """

    key: str
    label: str
    categorical: tuple[str, ...] = ()
    numeric: tuple[str, ...] = ()
    binary: tuple[str, ...] = ()
    fill_columns: Mapping[str, str] = field(default_factory=dict)

    @property
    def inputs(self) -> tuple[str, ...]:
        """The model's input columns, in feature vector order."""
        return self.categorical + self.numeric + self.binary

    def fill_column(self, numeric_input: str) -> str:
        return self.fill_columns.get(numeric_input, f"{numeric_input}_fill")


# Column roles for the survival model.
PASSENGER_ROLES = Roles(
    key="passenger_id",
    label="survived",
    categorical=(
        "name_prefix",
        "sex",
        "cabin_char",
        "cabin_multi",
        "embarked",
        "parch",
        "pclass",
        "sibsp",
    ),
    numeric=("age", "fare_rounded"),
    binary=("name_multiple",),
    fill_columns={"fare_rounded": "fare_fill"},
)


@dataclass(frozen=True)
class Feed:
    """A CSV feed definition: its expected header and its columns as (name, type) pairs in file order."""

    name: str
    header: str
    columns: tuple[tuple[str, str], ...]

    @property
    def column_names(self) -> list[str]:
        return [name for name, _ in self.columns]


def _get_table_columns(table: str) -> tuple[tuple[str, str], ...]:
    return tuple(tuple(column.split()) for column in TABLE_SCHEMAS[table].split(","))


# The three passenger feeds, with the headers used by their upstream sources.
TICKETS = Feed(
    "tickets",
    "PassengerId,Ticket,Fare,Cabin,Embarked,Pclass,Parch",
    _get_table_columns("passenger_tickets"),
)
DEMOGRAPHICS = Feed(
    "demographics",
    "PassengerId,Name,Sex,Age,SibSp",
    _get_table_columns("passenger_demographics"),
)
OUTCOMES = Feed(
    "outcomes", "PassengerId,Survived", _get_table_columns("passenger_outcomes")
)
PASSENGER_FEEDS = (TICKETS, DEMOGRAPHICS, OUTCOMES)
