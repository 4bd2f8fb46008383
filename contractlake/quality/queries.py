"""Entry points that run the data quality reports on a folder of delivered tables."""

from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from contractlake.contracts import DATASETS, ORDER_LINES, WEATHER, YIELD, Contract
from contractlake.contracts.model import PERIOD_DAYS
from contractlake.contracts.registry import StoredContract
from contractlake.operators.combine import union_all
from contractlake.operators.validation import explain_failures, validate
from contractlake.quality import (
    diagnostics,
    files,
    harvests,
    profiling,
    repairs,
    sketches,
    timeliness,
    versions,
)
from contractlake.sources.deliveries import Deliveries
from contractlake.sources.lake import Lake

# The first daily run after the extracts were taken.
SCHEDULED_RUN = datetime(2025, 3, 1, 6, tzinfo=UTC)


def validate_yield_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Validate raw yield against its contract and report violations for every rule."""
    return validate(Deliveries(spark, folder).extract(YIELD), YIELD)


def validate_weather_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Validate raw weather against its contract and report violations for every rule."""
    return validate(Deliveries(spark, folder).extract(WEATHER), WEATHER)


def validation_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report failed validation rules for both extracts, with expected and actual values."""
    deliveries = Deliveries(spark, folder)
    return _report_per_dataset(
        lambda contract: explain_failures(deliveries.extract(contract), contract)
    )


def stored_contract_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Report the rules that each extract violates in each stored version of its contract."""
    return _report_per_dataset_versions(
        Deliveries(spark, folder), versions.validate_versions
    )


def stored_contract_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Report the quality check results for each stored contract."""
    return _report_per_dataset_versions(
        Deliveries(spark, folder), versions.check_versions
    )


def contract_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Report the rows that each stored contract would newly reject or accept."""
    return _report_per_dataset_versions(
        Deliveries(spark, folder), versions.compare_versions
    )


def freshness_sla(
    spark: SparkSession, folder: str, as_of: datetime = SCHEDULED_RUN
) -> DataFrame:
    """Check both extracts, and each lot's weather, against the freshness SLA."""
    deliveries = Deliveries(spark, folder)

    def build_report(contract: Contract) -> DataFrame:
        group_column = "lote" if contract is WEATHER else None
        return timeliness.freshness(
            deliveries.extract(contract), contract, as_of, group_column
        )

    return _report_per_dataset(build_report).select(
        "dataset", "lote", "latest_date", "delay_hours", "passed"
    )


def delivery_delay_sla(spark: SparkSession, folder: str) -> DataFrame:
    """Count the messages that missed the delivery SLA, per feed and day."""
    deliveries = Deliveries(spark, folder)
    return _report_per_dataset(
        lambda c: timeliness.delivery_delays(deliveries.feed(c), c)
    )


def delivery_cadence_compliance(spark: SparkSession, folder: str) -> DataFrame:
    """Count on-time, late and missed daily and weekly periods for each feed and station."""
    deliveries = Deliveries(spark, folder)

    def build_report(contract: Contract, freshness: str) -> DataFrame:
        group_column = "lote" if contract is WEATHER else None
        sla_contract = replace(contract, freshness=freshness)
        report = timeliness.cadence_compliance(
            deliveries.feed(contract), sla_contract, group_column
        )
        return report.withColumn("freshness", lit(freshness))

    count_columns = [
        f"{status}_periods" for status in ("due", "on_time", "late", "missed")
    ]
    reports = _report_per_dataset(
        lambda c: union_all(build_report(c, freshness) for freshness in PERIOD_DAYS)
    )
    return reports.select("dataset", "freshness", "lote", *count_columns, "passed")


def csv_schema_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the column types of every uploaded file."""
    return files.infer_schemas(Deliveries(spark, folder).uploads())


def csv_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing and extra columns for every uploaded yield or weather file."""
    return files.check_headers(Deliveries(spark, folder).uploads(), DATASETS)


def csv_repeated_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate uploads and the original file for each."""
    return files.find_duplicate_files(Deliveries(spark, folder).uploads())


def csv_upload_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Count each upload's new, matching and conflicting records against the clean extracts."""
    deliveries = Deliveries(spark, folder)
    uploads = deliveries.uploads()
    return _report_per_dataset(
        lambda c: files.compare_with_existing(uploads, deliveries.clean(c), c)
    )


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile raw and silver row counts for each lot."""
    deliveries = Deliveries(spark, folder)
    return _report_per_dataset(
        lambda c: diagnostics.reconcile_row_counts(deliveries.extract(c), c, by="lote")
    )


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate keys in raw weather and whether their readings conflict."""
    return diagnostics.find_duplicate_keys(
        Deliveries(spark, folder).extract(WEATHER), WEATHER
    )


def invalid_value_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """List every distinct invalid value in both extracts."""
    deliveries = Deliveries(spark, folder)
    report = _report_per_dataset(
        lambda c: diagnostics.invalid_values(deliveries.extract(c), c, "lote")
    )
    return report.withColumnRenamed("source_count", "lot_count")


def value_repair_proposals(spark: SparkSession, folder: str) -> DataFrame:
    """Propose corrections for invalid values in both extracts that match common entry errors."""
    deliveries = Deliveries(spark, folder)
    return _report_per_dataset(
        lambda c: repairs.propose_repairs(deliveries.extract(c), c)
    )


def lot_quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Run the weather contract's checks for each lot's station."""
    return diagnostics.build_scorecard(
        Deliveries(spark, folder).extract(WEATHER), WEATHER, by="lote"
    )


def violation_row_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Sample up to five full rows for every rule that raw weather violates."""
    return diagnostics.sample_violations(
        Deliveries(spark, folder).extract(WEATHER), WEATHER
    )


def sampled_quality_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each raw weather column's null and violation rates from a random sample."""
    return diagnostics.estimate_error_rates(
        Deliveries(spark, folder).extract(WEATHER), WEATHER
    )


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an exact profile of every raw column in both extracts."""
    deliveries = Deliveries(spark, folder)
    return _report_per_dataset(
        lambda contract: profiling.profile_columns(deliveries.extract(contract))
    )


def contract_draft_from_data(spark: SparkSession, folder: str) -> DataFrame:
    """Infer a draft contract for each extract from its values alone."""
    deliveries = Deliveries(spark, folder)
    return _report_per_dataset(
        lambda contract: profiling.draft_contract(deliveries.extract(contract))
    )


def approx_distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct lots and keys per month, year and overall from stored monthly sketches."""
    lake = Lake.scratch(spark)
    deliveries = Deliveries(spark, folder)

    def build_report(contract: Contract) -> DataFrame:
        table = sketches.store_monthly_sketches(
            lake, contract.name, deliveries.extract(contract)
        )
        return sketches.estimate_distinct_by_period(table.read())

    return _report_per_dataset(build_report)


def approx_measure_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of each raw weather measure by month of the year."""
    return sketches.seasonal_percentiles(
        Deliveries(spark, folder).extract(WEATHER), WEATHER
    )


def lot_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report which lots match in the gold join, and suggest codes for unmatched lots."""
    deliveries = Deliveries(spark, folder)
    return harvests.match_lots(deliveries.clean(YIELD), deliveries.clean(WEATHER))


def yield_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find yields that are within contract bounds but are outliers for their crop and season."""
    return harvests.find_outliers(Deliveries(spark, folder).clean(YIELD))


def _report_per_dataset(build_report: Callable[[Contract], DataFrame]) -> DataFrame:
    return union_all(
        build_report(c).select(lit(c.name).alias("dataset"), "*") for c in DATASETS
    )


def _report_per_dataset_versions(
    deliveries: Deliveries,
    build_report: Callable[[DataFrame, list[StoredContract]], DataFrame],
) -> DataFrame:
    stored = deliveries.stored_contracts(*[dataset.name for dataset in DATASETS])
    return union_all(
        build_report(
            deliveries.extract(dataset),
            [s for s in stored if s.contract.name == dataset.name],
        )
        for dataset in DATASETS
    )
