"""Route observations to accepted or quarantine tables, and repair and replay quarantined rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffmill.operators import validation
from tariffmill.operators.bloom import apply_bloom_filter
from tariffmill.schemas import INPUT_SCHEMAS, PERIOD_KEY, string_columns_ddl
from tariffmill.session import bounded_tasks, meanwhile
from tariffmill.sinks.tables import Table
from tariffmill.workspace import stage

_OBSERVATION_SCHEMA = INPUT_SCHEMAS["observations"]
_REPAIR_SCHEMA = (
    f"obs_id bigint, {string_columns_ddl('old_hs_code', 'hs_code', 'old_value', 'value')}, "
    "reasons array<string>, readmitted boolean, period_year int, period_month int"
)


class QuarantineStore:
    """Tables partitioned by month in which each ``obs_id`` appears once, as accepted or quarantined."""

    def __init__(self, spark: SparkSession, folder: str):
        quarantine_schema = (
            f"{_OBSERVATION_SCHEMA}, n_copies bigint, reasons array<string>"
        )
        self.accepted = Table(
            spark, f"{folder}/accepted_observations", _OBSERVATION_SCHEMA, PERIOD_KEY
        )
        self.quarantine = Table(
            spark, f"{folder}/quarantined_observations", quarantine_schema, PERIOD_KEY
        )
        self.repairs = Table(
            spark, f"{folder}/observation_repairs", _REPAIR_SCHEMA, PERIOD_KEY
        )

    def sort_out(self, observations: DataFrame) -> None:
        """Validate observations and overwrite their months in the accepted and quarantine tables."""
        spark = observations.sparkSession
        with bounded_tasks(spark, observations):
            validated = validation.validate(observations)
            valid_rows = validated.filter(F.size("reasons") == 0)
            invalid_rows = validated.filter(F.size("reasons") > 0)
            with meanwhile(
                spark, lambda: self.quarantine.replace(invalid_rows, observations)
            ):
                self.accepted.replace(valid_rows, covering=observations)

    def replay(self, masters: DataFrame) -> None:
        """Repair quarantined rows, log each attempt, and move valid rows to the accepted table.

        Rows that still fail validation keep their original values. The quarantine table is written
        last, so an interrupted replay is safe to rerun.
        """
        with bounded_tasks(
            self.accepted.spark, self.accepted.read(), self.quarantine.read()
        ):
            repaired = validation.repair_formatting(self.quarantine.read(), masters)
            repaired = stage(repaired.withColumn("readmitted", F.size("reasons") == 0))
            row_key = [*PERIOD_KEY, "obs_id"]
            self.repairs.replace_keys(repaired.select(row_key), repaired)
            valid_rows = repaired.filter("readmitted")
            already_accepted = apply_bloom_filter(
                self.accepted.read(), valid_rows, "obs_id"
            )
            self.accepted.append(valid_rows.join(already_accepted, row_key, "anti"))
            original_values = {
                "hs_code": F.col("old_hs_code"),
                "value": F.col("old_value"),
            }
            invalid_rows = repaired.filter(~F.col("readmitted")).withColumns(
                original_values
            )
            self.quarantine.replace(invalid_rows, covering=repaired)
