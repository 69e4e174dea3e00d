"""Profile the source data and persist the findings."""

from collections.abc import Mapping
from contextlib import closing

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerbench.operators.frames import stack
from peerbench.parallel import map_concurrently, run_concurrently
from peerbench.plans.model import Model
from peerbench.profiling.profile import PreparedProfile, Profile
from peerbench.sources.store import Store, Version

_RESULT_FINDINGS = (
    "orphan_keys",
    "feasibility_summary",
    "key_cardinality",
    "exclusion_funnel",
    "score_class_counts",
    "score_outliers",
    "out_of_window_events",
    "date_format_profile",
    "dataset_inventory",
)
_REFERENCE_DATA_FINDINGS = (
    "value_frequencies",
    "duplicate_keys",
    "duplicate_emails",
    "unmapped_sessions",
    "multi_domain_sessions",
)
FINDINGS = _RESULT_FINDINGS + _REFERENCE_DATA_FINDINGS


def profile_sources(model: Model, store: Store) -> Version:
    """Write each finding to a table of the same name. `duplicate_emails` contains PII."""
    draft = store.draft()

    def write_findings(profile: Profile, names: tuple[str, ...]) -> None:
        map_concurrently(
            store.spark, lambda name: draft.write(name, getattr(profile, name)()), names
        )

    def write_result_findings() -> None:
        with closing(PreparedProfile(model)) as profile:
            write_findings(profile, _RESULT_FINDINGS)

    run_concurrently(
        store.spark,
        write_result_findings,
        lambda: write_findings(Profile(model), _REFERENCE_DATA_FINDINGS),
    )
    return draft.commit()


def profile_metrics(findings: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize the stored findings as one count per `dataset` and `metric`."""

    def summarize(dataset: str, finding: str, **metric_exprs: str) -> DataFrame:
        agg_exprs = (
            F.expr(expr).alias(metric) for metric, expr in metric_exprs.items()
        )
        return findings[finding].agg(F.lit(dataset).alias("dataset"), *agg_exprs)

    events_table = "raw_assessment_events"
    summaries = [
        findings["dataset_inventory"],
        findings["key_cardinality"].drop("rows"),
        summarize("raw_learners", "duplicate_emails", repeated_emails="count(*)"),
        summarize(
            "raw_curricular_experiences",
            "unmapped_sessions",
            unmapped_sessions="count(*)",
        ),
        summarize(
            events_table,
            "orphan_keys",
            orphan_learner_ids="count_if(entity = 'learner')",
            orphan_session_ids="count_if(entity = 'session')",
        ),
        summarize(
            events_table, "out_of_window_events", out_of_window_events="count(*)"
        ),
        summarize(events_table, "score_outliers", score_outliers="count(*)"),
        summarize(events_table, "feasibility_summary", feasible_rows="sum(valid_rows)"),
    ]
    return stack(
        summary.unpivot("dataset", None, "metric", "value") for summary in summaries
    )
