"""End-to-end CLI tests, from CSV exports to a refreshed dashboard. All people are fictional."""

import re
from datetime import datetime
from pathlib import Path

import pytest

from peerbench import Model, Store
from peerbench.cli import main
from tests.support import make_df, learner, rows, write_sources

EXPORTS = {
    "learners.csv": [
        "learner_id,first_name,last_name,cohort,matriculation_year,email,status",
        *(
            f"ab-{n},Ada,Okoro,Class of 2027,2023,{n}@example.org,Active"
            for n in (1, 2, 3)
        ),
    ],
    "curricular_experiences.csv": [
        "session_id,session_title,block,delivery_date,modality",
        'S1,"Fluids, salts",A,2024-09-01,Lab',
    ],
    "competency_crosswalk.csv": ["session_id,competency_domain", "s1,PC", "s1,PC"],
    "assessment_events.csv": [
        "event_id,learner_id,session_id,instrument,score,max_score,assessment_date",
        *(f"E{n},{n},S1,Quiz,{2 * n},10,9/5/24" for n in (1, 2, 3, 4)),
    ],
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands `@` to the temporary directory containing the exports."""
    (tmp_path / "exports").mkdir()
    for name, lines in EXPORTS.items():
        (tmp_path / "exports" / name).write_bytes("\r\n".join(lines).encode())
    (tmp_path / "rules.json").write_text('{"id_prefix": "AB"}')
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_build_refresh_report_and_export(spark, run, tmp_path, capsys):
    assert run("build --sources @exports --rules @rules.json --target @model") == 0
    assert run("ensure --sources @exports --target @model") == 0
    assert "Version 1 is complete" in capsys.readouterr().out

    roster_updates = [(1, datetime(2025, 1, 1), *learner("4", "2027"))]
    make_df(spark, roster_updates, "roster_updates").write.parquet(
        f"{tmp_path}/updates"
    )
    run("refresh --model @model --updates @updates")
    run("dashboard --sources @exports --model @model --target @reports")
    assert rows(Store(spark, tmp_path / "reports").current()["kpi"]) == [
        (4, 2, 2, 2, 0, 0)
    ]

    capsys.readouterr()
    run("export --model @model --target @export")
    (csv_file,) = Path(capsys.readouterr().out.strip()).glob("*.csv")
    expected_first_row = (
        "AB0001,2027,Patient Care,Review suggested,2,20.0%,50.0%,-30.0 pp"
    )
    assert csv_file.read_text().splitlines()[1] == expected_first_row

    run("superseded --target @model")
    (superseded_dir,) = capsys.readouterr().out.splitlines()
    assert Path(superseded_dir).parent.name == "mart_learner_competency_progression"

    write_sources(tmp_path / "deliveries", {"roster_updates": roster_updates})
    run("restate --model @model --deliveries @deliveries")
    assert re.search(r"raw_learners *\|3 *\|4", capsys.readouterr().out)


def test_stream_loads_lookups_and_rules_from_stored_model(spark, run, tmp_path):
    run("build --sources @exports --rules @rules.json --target @model")
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "day1.csv").write_text(
        "\n".join(EXPORTS["assessment_events.csv"])
    )
    run("stream mart --model @model --inbox @inbox --format csv --target @live")
    batch, streamed = (
        Model(Store(spark, tmp_path / name).current()) for name in ("model", "live")
    )
    assert sorted(rows(streamed.mart)) == sorted(rows(batch.mart))


def test_publishes_derived_tables_from_stored_model(spark, run, tmp_path):
    run("build --sources @exports --rules @rules.json --target @model")
    expected_outputs = {
        "monthly-snapshots": ("mart_snapshots", 33),
        "review-packets": ("review_packets", 1),
        "early-warnings": ("early_warning_risks", 3),
        "pair-estimates": ("pair_score_estimates", 3),
        "segments": ("learner_segments", 3),
        "domain-suggestions": ("session_domain_suggestions", 1),
    }
    for product, (table, row_count) in expected_outputs.items():
        run(f"publish {product} --model @model --target @{product}")
        assert Store(spark, tmp_path / product).current()[table].count() == row_count


def test_rejects_model_directory_as_target(run):
    with pytest.raises(SystemExit, match="folder of its own"):
        run("export --model @model --target @model/")


def test_quality_issues_set_exit_code_for_gate_but_not_profile(run):
    assert run("gate --sources @exports --rules @rules.json --target @gate") == 1
    assert run("profile --sources @exports --target @profile") == 0


def test_query_and_uploads_commands_write_output(spark, run, tiny, tmp_path):
    run(f"query dataset_inventory {tiny} --output @inventory")
    run(f"uploads --uploads {tiny}/assessment_uploads.parquet --target @uploads")
    assert spark.read.parquet(f"{tmp_path}/inventory").count() == 4
    assert len(Store(spark, tmp_path / "uploads").current()) == 2
