"""Jobs that update a model's scoring history and the tables derived from the prediction log."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, collect_list, explode, lit, size

from purser.functions.values import is_class
from purser.operators.monitoring import (
    MODEL_PASSENGER_KEYS,
    deduplicate_log,
    merge_latest_predictions,
    get_latest_predictions,
)
from purser.operators.scoring import score
from purser.operators.skew import skew_aware_join
from purser.operators.versions import (
    PRODUCTION,
    VERSION_KEYS,
    join_event_as_of,
    max_version_where,
)
from purser.plans.scoring import load_production, get_model_records, score_versions
from purser.schemas import MAIN_MODEL, PASSENGER_ROLES, Roles
from purser.sources.datasets import create_small_df
from purser.sources.keyed_table import KeyedTable
from purser.sources.registry import Registry
from purser.sources.scratch import materialize
from purser.sources.warehouse import Warehouse

HISTORY_TABLE = "prediction_history"
# Scheduled time of the daily scoring run.
SCHEDULED_TIME = time(0, 0, 35, tzinfo=UTC)


def days_between(start_date: date, end_date: date) -> list[date]:
    """Return every date from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]


class ScoringHistory:
    """One model's prediction history, stored in a table partitioned by ``batch_date``."""

    def __init__(
        self,
        registry: Registry,
        model_name: str = MAIN_MODEL,
        table: str = HISTORY_TABLE,
        roles: Roles = PASSENGER_ROLES,
    ):
        self.registry = registry
        self.warehouse = registry.warehouse
        self.model_name = model_name
        self.table = table
        self.roles = roles
        self._columns = ["batch_date", "version_no", roles.key, "prediction"]

    def read(self) -> DataFrame:
        if self.warehouse.exists(self.table):
            return self.warehouse.read(self.table).select(*self._columns)
        schema = f"batch_date date, version_no bigint, {self.roles.key} string, prediction double"
        return create_small_df(self.registry.spark, [], schema)

    def start_from_log(self, log: DataFrame) -> None:
        """Overwrite the history with this model's rows from a prediction log, without cleaning or deduplication."""
        model_log = log.filter(col("model_name") == self.model_name).select(
            *self._columns
        )
        self.warehouse.overwrite(model_log, self.table, ["batch_date"])

    def score_day(self, features: DataFrame, batch_date: date) -> None:
        """Score every feature row with the current Production version and overwrite the date's partition."""
        scored = self._score_live(features, batch_date)
        if (
            batch_date.isoformat() in self.warehouse.partitions(self.table)
            and features.isEmpty()
        ):
            self.warehouse.empty_partition(self.table, batch_date.isoformat())
        else:
            self.warehouse.replace_partitions(scored, self.table, "batch_date")

    def score_unscored(self, features: DataFrame, batch_date: date) -> DataFrame:
        """Append predictions for passengers with no valid prediction yet, and return the new rows."""
        key = self.roles.key
        scored_keys = self._classes().select(key).distinct()
        unscored = skew_aware_join(
            features.filter(col(key).isNotNull()), scored_keys, [key], "anti"
        )
        new_predictions = materialize(self._score_live(unscored, batch_date))
        self.warehouse.add_to_partitions(new_predictions, self.table, "batch_date")
        return new_predictions

    def score_missed_days(
        self, features: DataFrame, schedule: Sequence[date]
    ) -> DataFrame:
        """Backfill scheduled dates that have no valid predictions, using the Production version as of each run time.

        A date is skipped if it has no such version or the saved model is missing. Like the daily run, this
        overwrites any rows left in the partition by failed attempts. Returns the added rows.
        """
        scored_dates = (
            self._classes()
            .filter(col("batch_date").isin(list(schedule)))
            .select("batch_date")
            .distinct()
        )
        missed_dates = sorted(
            set(schedule) - {row.batch_date for row in scored_dates.collect()}
        )
        # Score once per version, regardless of how many dates it was in Production.
        versions = (
            self._live_on(missed_dates)
            .groupBy("version_no", "run_id")
            .agg(collect_list("batch_date").alias("days"))
        )
        scored = score_versions(
            self.registry, versions, features, self.roles
        ).withColumn("batch_date", explode("days"))
        self.warehouse.replace_partitions(
            scored.select(*self._columns), self.table, "batch_date"
        )
        return self._classes().filter(col("batch_date").isin(missed_dates))

    def _classes(self) -> DataFrame:
        return self.read().filter(is_class(col("prediction")))

    def _score_live(self, features: DataFrame, batch_date: date) -> DataFrame:
        production = load_production(self.registry, self.model_name, self.roles)
        metadata = {
            "batch_date": lit(batch_date),
            "version_no": lit(production.version_no).cast("bigint"),
        }
        return (
            score(production.model, features, self.roles, "prediction")
            .withColumns(metadata)
            .select(*self._columns)
        )

    def _live_on(self, days: Sequence[date]) -> DataFrame:
        """Return the highest registered version in Production at each day's scheduled run time."""
        versions, events = get_model_records(self.registry, self.model_name)
        model_key = {"model_name": self.model_name}
        schedule_rows = [
            {
                **model_key,
                "batch_date": day,
                "due": datetime.combine(day, SCHEDULED_TIME),
            }
            for day in days
        ]
        calendar = create_small_df(
            self.registry.spark,
            schedule_rows,
            "model_name string, batch_date date, due timestamp",
        )
        # The join yields one row per version and day, so its fan-out is bounded by the schedule.
        version_days = versions.select(*VERSION_KEYS, "run_id").join(
            broadcast(calendar), "model_name"
        )
        return (
            join_event_as_of(version_days, events, "due")
            .groupBy("batch_date")
            .agg(
                max_version_where(col("event.stage") == PRODUCTION, "run_id").alias(
                    "live"
                )
            )
            .select("batch_date", "live.*")
        )


def compact_log(
    warehouse: Warehouse, log: DataFrame, table: str = "prediction_log"
) -> DataFrame:
    """Overwrite the table with the deduplicated log. ``log`` may read from it: it stays intact until the write ends."""
    warehouse.overwrite(deduplicate_log(log), table)
    return warehouse.read(table)


def upsert_latest_predictions(
    warehouse: Warehouse, log: DataFrame, table: str = "latest_predictions"
) -> DataFrame:
    """Upsert the latest valid prediction per model and passenger from the log, and return the updated table.

    Pass only complete days with no pending retries. Days may arrive out of order or more than once.
    """
    target = KeyedTable(warehouse, table, MODEL_PASSENGER_KEYS)
    incoming = get_latest_predictions(log)
    merged = (
        merge_latest_predictions(target.read(), incoming)
        if target.exists()
        else incoming
    )
    target.upsert(merged.withColumn("n_days", size("days").cast("bigint")))
    return target.read()
