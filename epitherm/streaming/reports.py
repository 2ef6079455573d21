"""Streaming jobs for incidence reports and their corrections."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epitherm.columns import (
    LABEL,
    RATE,
    RECORD_ID,
    REPORT_PLACE,
    REPORT_YEAR,
    YEAR_PLACE_KEYS,
)
from epitherm.functions.measures import OUTBREAK_THRESHOLD, outbreak_label
from epitherm.operators.features import Climate, year_place_columns
from epitherm.operators.joins import distinct_join_keys
from epitherm.operators.revisions import CORRECTION_VERSION
from epitherm.plans.climate import compute_climate
from epitherm.plans.training_table import add_outbreak_label
from epitherm.session import run_concurrently
from epitherm.sources.inputs import Inputs
from epitherm.sources.schemas import BIGINT, CORRECTIONS, INT, REPORTS, Table, struct
from epitherm.sources.versioned_table import VersionedTable
from epitherm.sources.workspace import Workspace
from epitherm.storage import checkpoint
from epitherm.streaming.pacing import UNTIL_CAUGHT_UP, Pacing

__all__ = ["stream_label_reports", "stream_corrected_outbreak_counts"]

_COUNTS = {"report_count": BIGINT, "outbreak_count": BIGINT}

LIVE_COUNTS = Table("live_outbreak_counts", struct(year=INT, m49=BIGINT, **_COUNTS))

# Per-record count deltas applied by the corrections in each micro-batch.
CORRECTION_DELTAS = Table(
    "correction_moves",
    struct(record_id=BIGINT, year=INT, m49=BIGINT, **_COUNTS, batch=BIGINT),
    "batch",
)


def stream_label_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = OUTBREAK_THRESHOLD,
    pacing: Pacing = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Enrich incoming reports with climate features and an outbreak label, and append them to a table.

    Features are computed once at startup for every grid year and known place, so they also
    cover years and places with no previous reports.
    """
    inputs = Inputs(spark, data_dir)
    reports = inputs.stream(REPORTS, pacing.files_per_batch).select(
        RECORD_ID, REPORT_YEAR, REPORT_PLACE, RATE
    )
    climate = compute_climate(inputs)
    static_climate = Climate(
        *run_concurrently(
            spark, lambda: checkpoint(climate.domain), lambda: checkpoint(climate.local)
        )
    )
    return pacing.append(
        add_outbreak_label(static_climate.attach(reports), threshold),
        Workspace(spark, output_dir),
        "labelled_reports",
    )


def _group_and_label_struct() -> Column:
    return F.struct(*year_place_columns(), outbreak_label().alias(LABEL))


def _track_record_states(reports: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the original report and latest correction for each record updated in a micro-batch.

    The state store holds both, so corrections are matched to reports by key. In a streaming query,
    ``current_timestamp()`` is the batch timestamp, even on replay, so it identifies new reports.
    """
    corrected = F.when(
        F.expr("withdrawn IS NOT TRUE"), _group_and_label_struct()
    ).alias("counted")
    correction_events = corrections.select(
        RECORD_ID, F.struct(*CORRECTION_VERSION, corrected).alias("correction")
    )
    report_events = reports.select(
        RECORD_ID,
        _group_and_label_struct().alias("original"),
        F.current_timestamp().alias("arrived_at"),
    )
    by_record = report_events.unionByName(
        correction_events, allowMissingColumns=True
    ).groupBy(RECORD_ID)
    is_new = (F.min("arrived_at") == F.current_timestamp()).alias("is_new")
    return by_record.agg(
        F.max("original").alias("original"),
        F.max("correction").alias("correction"),
        is_new,
    )


def _to_signed_counts(records: DataFrame, how: str, sign: int) -> DataFrame:
    """Return per-record deltas that increment or decrement the counts of the group in struct column ``how``."""
    count_exprs = [
        f"{sign}L AS report_count",
        f"{sign}L * {how}.{LABEL} AS outbreak_count",
    ]
    return records.filter(f"{how} IS NOT NULL").selectExpr(
        RECORD_ID, f"{how}.year", f"{how}.m49", *count_exprs
    )


def _sum_net_deltas(deltas: DataFrame, *keys: str) -> DataFrame:
    totals = deltas.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in _COUNTS])
    return totals.filter("report_count != 0 OR outbreak_count != 0")


def _compute_pending_deltas(
    records: DataFrame, previous_deltas: DataFrame
) -> DataFrame:
    """Return the deltas from each record's original to its corrected counts, net of those already applied."""
    corrected = records.filter("correction IS NOT NULL")
    applied_deltas = previous_deltas.join(
        distinct_join_keys(corrected, [RECORD_ID], corrected.count()),
        RECORD_ID,
        "left_semi",
    )
    retractions = applied_deltas.drop("batch").withColumns(
        {name: -F.col(name) for name in _COUNTS}
    )
    target_deltas = _to_signed_counts(corrected, "correction.counted", 1).union(
        _to_signed_counts(corrected, "original", -1)
    )
    return _sum_net_deltas(
        target_deltas.unionByName(retractions), RECORD_ID, *YEAR_PLACE_KEYS
    )


def stream_corrected_outbreak_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pacing: Pacing = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Incrementally maintain outbreak counts per year and place as corrections update, reassign or withdraw reports.

    Each report is read once into the state store. Each micro-batch publishes a new version of
    the counts by adding its new reports and correction deltas to the previous version.
    """
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    counts = VersionedTable(workspace, LIVE_COUNTS)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        records = checkpoint(batch)
        if counts.version() != batch_id:
            correction_deltas = _compute_pending_deltas(
                records,
                workspace.read_or_empty(CORRECTION_DELTAS).filter(
                    F.col("batch") < batch_id
                ),
            )
            correction_deltas = workspace.write_result(
                f"{CORRECTION_DELTAS.name}/batch={batch_id}", correction_deltas
            )
            deltas = correction_deltas.union(
                _to_signed_counts(records.filter("is_new"), "original", 1)
            ).drop(RECORD_ID)
            counts.publish(
                batch_id, _sum_net_deltas(counts.read().union(deltas), *YEAR_PLACE_KEYS)
            )

    states = _track_record_states(
        *(
            inputs.stream(table, pacing.files_per_batch)
            for table in (REPORTS, CORRECTIONS)
        )
    )
    pacing.run(
        states.writeStream.outputMode("update").foreachBatch(process_batch),
        workspace,
        LIVE_COUNTS.name,
    )
    return counts.read()
