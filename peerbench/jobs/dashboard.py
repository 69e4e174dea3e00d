"""Refresh the seven report tables read by the programme director's dashboard."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerbench.jobs.build import ensure_model
from peerbench.labels import Status
from peerbench.operators.frames import explode_records, union_with_labels
from peerbench.parallel import map_concurrently
from peerbench.plans.mart import has_status
from peerbench.plans.model import Model
from peerbench.reports import coverage, signals
from peerbench.rules import DEFAULT_RULES, Rules
from peerbench.sources.store import Store, Version
from peerbench.sources.tables import Sources

REPORTS: dict[str, Callable[[Model], DataFrame]] = {
    "kpi": signals.headline_kpis,
    "status": lambda m: signals.add_status_labels(signals.status_distribution(m)),
    "domain": lambda m: signals.domain_status_counts(m.mart),
    "follow_up": lambda m: signals.follow_up_list(m.mart),
    "quality": lambda m: coverage.score_quality_counts(m.fact),
    "coverage": lambda m: coverage.coverage_reasons(m.fact),
    "cohort": lambda m: signals.cohort_medians(m.peers),
}


def refresh_dashboard(
    sources: Sources,
    model_store: Store,
    report_store: Store,
    rules: Rules = DEFAULT_RULES,
) -> Version:
    """Atomically replace all reports from one model version, building the model if missing."""
    if model_store.root == report_store.root:
        raise ValueError(
            "The reports would replace the model; give them a store of their own"
        )
    version = ensure_model(sources, model_store, rules).version
    model = Model.stored(version)
    draft = report_store.draft()
    map_concurrently(
        sources.spark, lambda name: draft.write(name, REPORTS[name](model)), REPORTS
    )
    return draft.commit(model_version=version.number)


def dashboard_metrics(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the stored reports into one metrics table keyed by `section`, `item` and `detail`."""
    signal_counts = reports["follow_up"].agg(
        *(
            F.count_if(has_status(signal)).alias(signal)
            for signal in (Status.MONITOR, Status.STRENGTH)
        )
    )
    tables = {**reports, "follow_up": signal_counts}
    status = F.col("monitor_status")
    cohort = F.col("cohort_year")
    metrics = {
        "kpi": [_build_metric_record(name, name) for name in tables["kpi"].columns],
        "status": [
            _build_metric_record("row_count", status, "pairs"),
            _build_metric_record("learner_count", status, "learners"),
        ],
        "domain": [
            _build_metric_record("row_count", F.col("competency_domain"), status)
        ],
        "follow_up": [
            _build_metric_record(name, name) for name in signal_counts.columns
        ],
        "quality": [_build_metric_record("event_count", F.col("score_quality_status"))],
        "coverage": [_build_metric_record("event_count", F.col("reason"))],
        "cohort": [
            _build_metric_record("learner_domain_pairs", cohort, "pairs"),
            _build_metric_record("median_score_pct", cohort, "median"),
        ],
    }
    sections = {
        name: tables[name].select(explode_records(records))
        for name, records in metrics.items()
    }
    return union_with_labels(sections, "section")


def _build_metric_record(
    value_col: str, item: Column | str, detail: Column | str | None = None
) -> dict:
    return {
        "item": item,
        "detail": F.lit(detail).cast("string"),
        "value": F.col(value_col).cast("double"),
    }
