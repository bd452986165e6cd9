"""End-to-end tests for the batch jobs. All companies and invalid records are synthetic."""

from dataclasses import replace

import pytest

from scopeline.catalog import QUERIES
from scopeline.cli import main
from scopeline.errors import ContractViolation
from scopeline.plans.batch import BatchJob, StepResult, ValidationMode
from scopeline.plans.loads import full_reload, initialize_warehouse
from scopeline.plans.publishing import read_master_export, read_summary
from scopeline.plans.risk_scoring import score_delivery
from scopeline.sources.delivery import Delivery
from scopeline.sources.versions import VersionedFolder, read_published
from scopeline.sources.warehouse import Warehouse
from scopeline.tables import (
    BATCH_TABLES,
    COMPANY,
    PILLAR_SCORE,
    RISK_MATRIX,
    SCOPE_EMISSIONS,
    SUPPLIER_AUDIT,
)
from tests.support import (
    append_parquet_file,
    assert_matches_plain_sql,
    assert_same_rows,
    make_df,
    part_files,
    collect_tuples,
    write_files,
)

EMISSIONS = "ticker,reporting_year,scope,co2e_mt_million\nB,2023,3,4\nA,2023,1,1\nA,2023,2,1\nA,2023,3,6\nA,2022,3,5\n"
BAD_SCOPE = "A,2023,4,8\n"
BAD_YEAR = "A,2031,3,1\n"
FILES = {
    "company.csv": 'ticker,name\nB,Bee\nA,"Acme, Inc."\nC,Quiet\n',
    "pillar_score.csv": "ticker,reporting_year,pillar_e,pillar_s,pillar_g,composite\nA,2023,80,60,40,63\n",
    "supplier_audit.csv": "ticker,reporting_year,pass_rate_pct\nA,2023,92\nA,2019,70\n",
    "scope_emissions.csv": EMISSIONS,
}
EXPECTED_EXPORT = [
    "ticker,name,hq_city,sbti_validated,reporting_year,scope1,scope2,scope3,total_co2e,scope3_pct,"
    "pillar_e,pillar_s,pillar_g,composite,supplier_compliance_pct",
    'A,"Acme, Inc.",,0,2022,,,5.0,,,,,,,',
    'A,"Acme, Inc.",,0,2023,1.0,1.0,6.0,8.0,75.0,80.0,60.0,40.0,63.0,92.0',
    "B,Bee,,0,2023,,,4.0,,,,,,,",
    "C,Quiet,,0,,,,,,,,,,,",
]


def _make_job(spark, tmp_path, files, **options) -> BatchJob:
    delivery = Delivery(
        spark, write_files(tmp_path / f"in{len(list(tmp_path.iterdir()))}", files)
    )
    return BatchJob(
        delivery,
        Warehouse(spark, str(tmp_path / "warehouse")),
        str(tmp_path / "out"),
        **options,
    )


def _read_output_text(spark, folder) -> str:
    parts = part_files(VersionedFolder(spark, str(folder)).current_path())
    return "".join(part.read_bytes().decode() for part in parts)


def _count_writes(job: BatchJob) -> list[int]:
    """Return the number of versions written for each batch table."""
    folders = [
        VersionedFolder(job.warehouse.spark, f"{job.warehouse.location}/{table.name}")
        for table in BATCH_TABLES
    ]
    return [len(list(folder.newest_first())) for folder in folders]


def test_failed_run_resumes_and_rerun_is_idempotent(spark, tmp_path, monkeypatch):
    invalid_csv = EMISSIONS + BAD_SCOPE + BAD_YEAR + "A,soon,1,1\n"
    job = _make_job(
        spark, tmp_path, FILES | {"scope_emissions.csv": invalid_csv}, run_id="r1"
    )
    original_replace = Warehouse.replace

    def fail_on_emissions(warehouse, table, *args):
        if table == SCOPE_EMISSIONS:
            raise OSError("storage went away")
        return original_replace(warehouse, table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Warehouse, "replace", fail_on_emissions)
        job.run()
    assert _count_writes(job) == [1, 1, 0, 1]
    assert not (tmp_path / "out" / "master").exists()

    assert [step.row_count for step in job.run().steps] == [
        3,
        1,
        5,
        2,
        None,
        None,
        4,
        2,
    ]
    assert _count_writes(job) == [1, 1, 1, 1]
    assert _read_output_text(spark, tmp_path / "out" / "master") == "".join(
        f"{line}\r\n" for line in EXPECTED_EXPORT
    )
    assert (
        _read_output_text(spark, tmp_path / "out" / "scope3_report")
        == "  B      100.0%\n  A       75.0%\n"
    )
    quarantined_rows = collect_tuples(
        job.warehouse.read_quarantine(SCOPE_EMISSIONS), "line_no", "reason"
    )
    assert_same_rows(
        quarantined_rows, [(7, "bad_scope"), (8, "bad_year"), (9, "bad_number")]
    )

    emissions = collect_tuples(job.warehouse.read(SCOPE_EMISSIONS))
    export = collect_tuples(read_master_export(spark, job.output_dir))
    replace(job, run_id="r2", tables=[SCOPE_EMISSIONS]).run()
    assert _count_writes(job) == [1, 1, 2, 1]
    assert_same_rows(job.warehouse.read(SCOPE_EMISSIONS), emissions)
    assert_same_rows(read_master_export(spark, job.output_dir), export)


def test_stop_after_limits_tables_loaded(spark, tmp_path):
    job = _make_job(spark, tmp_path, FILES, run_id="r1")
    assert [step.status for step in job.run(stop_after=2).steps[:4]] == [
        "ok",
        "ok",
        "not_run",
        "not_run",
    ]
    assert _count_writes(job) == [1, 1, 0, 0]
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["run_report"]


def test_strict_run_publishes_only_when_contract_checks_pass(spark, tmp_path):
    job = _make_job(spark, tmp_path, FILES, validation=ValidationMode.STRICT)
    successful_run = job.run()
    successful_run.raise_for_failure()
    assert [(step.status, step.row_count) for step in successful_run.steps] == [
        ("ok", n) for n in (3, 1, 5, 2, 0, 0, 4, 2)
    ]

    invalid_files = {"scope_emissions.csv": EMISSIONS + BAD_YEAR * 2}
    failed_run = _make_job(
        spark, tmp_path, invalid_files, validation=ValidationMode.STRICT
    ).run()
    assert [step.status for step in failed_run.steps[:5]] == [
        "skipped",
        "skipped",
        "ok",
        "skipped",
        "ok",
    ]
    assert failed_run.steps[5:] == [
        StepResult("check_year", "failed", 2),
        StepResult("export", "not_run"),
        StepResult("summary", "not_run"),
    ]
    with pytest.raises(ContractViolation, match="'year' is broken 2"):
        failed_run.raise_for_failure()
    assert collect_tuples(
        read_published(spark, f"{job.output_dir}/run_report").orderBy("step_no")
    )[5] == (6, *failed_run.steps[5])
    assert _count_writes(job) == [1, 1, 1, 1]
    assert (
        _read_output_text(spark, tmp_path / "out" / "master").splitlines()
        == EXPECTED_EXPORT
    )


def test_strict_run_validates_delivery_when_stopping_early(spark, tmp_path):
    job = _make_job(
        spark,
        tmp_path,
        FILES | {"scope_emissions.csv": EMISSIONS + BAD_SCOPE},
        validation=ValidationMode.STRICT,
    )
    assert StepResult("check_scope", "failed", 1) in job.run(stop_after=2).steps
    assert _count_writes(job) == [0, 0, 0, 0]


def test_cli_sets_validation_mode(spark, tmp_path, capsys):
    input_dir = write_files(tmp_path / "in", {"carbon.csv": EMISSIONS + BAD_SCOPE})
    command = ["batch", "--input", input_dir, "--file", "scope_emissions", "carbon.csv"]
    command += [
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--output",
        str(tmp_path / "out"),
        "--validation",
    ]
    assert main([*command, "strict"]) == 1
    assert "failed" in capsys.readouterr().out
    assert main([*command, "off"]) == 0
    stdout = capsys.readouterr().out
    assert stdout.endswith("  B      100.0%\n  A       37.5%\n")
    assert f"2 of 2 in {tmp_path}/out/scope3_report" in stdout
    assert_same_rows(
        collect_tuples(
            read_summary(spark, str(tmp_path / "out")), "ticker", "pct_scope3"
        ),
        [("A", 37.5), ("B", 100.0)],
    )


def test_full_reload_truncates_on_header_only_file_and_skips_missing_file(
    spark, tmp_path, caplog
):
    initial_tables = {
        "company": make_df(spark, COMPANY, [("A", "Acme")]),
        "supplier_audit": make_df(spark, SUPPLIER_AUDIT, [(1, "A", 2020)]),
    }
    warehouse = initialize_warehouse(
        Warehouse(spark, str(tmp_path / "warehouse")), initial_tables
    )
    delivery = Delivery(
        spark,
        write_files(tmp_path / "in", {"supplier_audit.csv": "ticker,reporting_year\n"}),
    )
    assert_same_rows(
        full_reload(warehouse, delivery, [COMPANY, SUPPLIER_AUDIT, PILLAR_SCORE]),
        [
            ("company", "skipped", 1, 0, 1, None, None),
            ("supplier_audit", "replaced", 1, 0, 0, None, None),
            ("pillar_score", "skipped", 0, 0, 0, None, None),
        ],
    )
    assert "company: no file was delivered" in caplog.text
    assert (
        initialize_warehouse(warehouse, initial_tables).read(SUPPLIER_AUDIT).isEmpty()
    )


def test_risk_scoring_from_hand_edited_files(spark, tmp_path):
    header = "stage,risk_type,likelihood,impact,inherent_score,narrative\n"
    files = FILES | {
        "scope_emissions.csv": EMISSIONS + "B,2023,3,4\n",
        "risk_cells/a.csv": header
        + 'Mix & Mill,Carbon,4,5,1,dust, "fumes", noise\nShipping,Carbon,5,5,,\ncut,short\n',
        "risk_cells/b.csv": header + "Shipping,Social,1,2,2,\n" * 2,
        "risk_register.csv": 'risk,quantified_value\nDust,"−8% waste, $2–3M"\n',
    }
    output_dir = str(tmp_path / "out")
    stage_args = ["--stage", "Mix & Mill", "--stage", "Shipping"]
    assert (
        main(
            [
                "risk-scoring",
                "--input",
                write_files(tmp_path / "in", files),
                "--output",
                output_dir,
                *stage_args,
            ]
        )
        == 0
    )

    def read_output(name):
        return read_published(spark, f"{output_dir}/{name}")

    assert_same_rows(read_output("headline"), [(4, 2, 1, 1, 63.0, 2023, 75.0, 1)])
    assert collect_tuples(
        read_output("register"), "quantified_value", "pct", "usd_m_high"
    ) == [("−8% waste, $2–3M", 8.0, 3.0)]
    assert collect_tuples(read_output("hotspots"), "stage", "inherent_score") == [
        ("Shipping", 25),
        ("Mix & Mill", 20),
    ]
    assert read_output("heatmap").columns == [
        "grid_id",
        "risk_type",
        "mix_mill",
        "shipping",
    ]
    assert collect_tuples(read_output("heatmap")) == [(1, "Carbon", 20, 25)]
    assert ('dust, "fumes", noise',) in collect_tuples(
        read_output("risk_cells"), "narrative"
    )
    assert collect_tuples(read_output("refused_grids")) == [
        (2, "Social", "Shipping", 2)
    ]
    assert collect_tuples(read_output("refused_tickers")) == [("B",)]
    assert collect_tuples(read_output("quarantine/risk_cells"), "line", "reason") == [
        ("cut,short", "ragged")
    ]


def test_risk_scoring_preserves_all_cells_with_many_stages(spark, tmp_path):
    grid_csv = "header\n" + "".join(f"Stage {i},Carbon,5,5,,\n" for i in range(1500))
    headline_df = score_delivery(
        Delivery(spark, write_files(tmp_path, {"risk_cells.csv": grid_csv})),
        f"{tmp_path}/out",
    )
    assert collect_tuples(headline_df, "cells", "hotspots") == [(1500, 1500)]
    assert (
        read_published(spark, f"{tmp_path}/out/heatmap_scores")
        .select("stage")
        .distinct()
        .count()
        == 1500
    )


def test_cli_passes_options_to_queries(spark, tmp_path):
    append_parquet_file(tmp_path, COMPANY, [])
    append_parquet_file(
        tmp_path, SCOPE_EMISSIONS, [(1, "A", 2023, 4, 1.0), (2, "A", 2023, 4, 1.0)]
    )
    append_parquet_file(
        tmp_path,
        RISK_MATRIX,
        [
            (n, ticker, 2023, "s", "op", n, 1)
            for n, ticker in enumerate("AABC", start=1)
        ],
    )

    def run_query(name, *options):
        return main(
            [
                "query",
                name,
                "--tables",
                str(tmp_path),
                "--output",
                f"{tmp_path}/out",
                *options,
            ]
        )

    for name in ("emissions_validation_gate", "latest_scope_breakdown"):
        assert (run_query(name), run_query(name, "--strict")) == (0, 1)
    assert (
        run_query(
            "dashboard_risk_filter",
            "--ticker",
            "A",
            "--ticker",
            "B",
            "--min-score",
            "2",
        )
        == 0
    )
    filtered_df = read_published(spark, f"{tmp_path}/out/results/dashboard_risk_filter")
    assert_same_rows(collect_tuples(filtered_df, "risk_id"), [(2,), (3,)])
    with pytest.raises(SystemExit, match="does not take --strict"):
        run_query("scope3_share", "--strict")


def test_cli_lists_queries_and_publishes_results(spark, sample_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    assert (
        main(
            ["query", "risk_heatmap", "--tables", sample_dir, "--output", str(tmp_path)]
        )
        == 0
    )
    assert_matches_plain_sql(
        read_published(spark, f"{tmp_path}/results/risk_heatmap"),
        "risk_heatmap",
        sample_dir,
    )
    assert read_published(spark, f"{tmp_path}/refused_grids").columns == [
        "grid_id",
        "risk_type",
        "stage",
        "copies",
    ]
