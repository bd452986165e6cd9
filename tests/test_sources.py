"""Tests for reading deliveries and storing results. The malformed CSV data is synthetic."""

import csv
import io
from contextlib import ExitStack
from itertools import product
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from scopeline.functions.fields import unquote_field, split_fields, try_cast_value
from scopeline.scratch import materialize, scratch_folder, scratch_scope
from scopeline.session import run_concurrently, session_defaults
from scopeline.sources.archive import unpack
from scopeline.sources.delivery import Delivery, read_inferred, with_ids
from scopeline.sources.exports import read_csv_export, write_csv
from scopeline.sources.grids import validate_grid_files
from scopeline.sources.lines import number_lines, scan_files
from scopeline.sources.parquet import read_table
from scopeline.sources.records import get_accepted_records, get_rejected_records
from scopeline.sources.versions import VersionedFolder, publish, read_published
from scopeline.sources.warehouse import Warehouse
from scopeline.tables import (
    COMPANY,
    CSV_LINE,
    OPPORTUNITY,
    PILLAR_SCORE,
    RISK_MATRIX,
    SASB_WEIGHTS,
    SCOPE_EMISSIONS,
)
from tests.support import (
    large_input_settings,
    assert_same_rows,
    make_df,
    part_files,
    settings,
    collect_tuples,
    write_files,
)


def _all_texts(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for length in range(1, max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def _parse_csv_strict(line: str) -> list[str | None] | None:
    """Parse a line with Python's csv module, returning None if no valid quoting of the fields reproduces it."""
    fields = next(csv.reader([line]))
    quoting_variants = [
        [
            '"' + text.replace('"', '""') + '"',
            *([] if set(text) & set('",') else [text]),
        ]
        for text in fields
    ]
    is_valid = any(
        ",".join(candidate) == line for candidate in product(*quoting_variants)
    )
    return [text or None for text in fields] if is_valid else None


def test_split_fields_matches_strict_python_csv_on_all_short_lines(spark):
    lines = _all_texts('a ,"', 6)
    fields_df = make_df(spark, "line string", [(line,) for line in lines]).select(
        "line", F.explode(split_fields("line"))
    )
    expected = [
        (line, text) for line in lines for text in _parse_csv_strict(line) or ()
    ]
    assert collect_tuples(fields_df.select("line", unquote_field("col"))) == expected


def test_fields_follow_rfc_4180(spark):
    long_text = 'a ""b"", ' * 20_000
    expected = {
        "a,,b,": ["a", None, "b", None],
        '"a,b",""," c ",""""': ["a,b", None, " c ", '"'],
        f'"{long_text}",x': [long_text.replace('""', '"'), "x"],
    }
    lines_df = make_df(
        spark,
        "line string",
        [(line,) for line in [*expected, '"open', 'in"side', '"a"b', 'a, "b"']],
    )
    fields_df = lines_df.select(
        "line", F.explode(split_fields("line")).alias("field")
    ).select("line", unquote_field("field"))
    assert collect_tuples(fields_df) == [
        (line, text) for line, texts in expected.items() for text in texts
    ]


def test_numbers_are_parsed_strictly(spark):
    expected = [
        (" +7 ", 7, 7.0),
        ("007", 7, 7.0),
        ("2147483648", None, 2147483648.0),
        ("1.", None, 1.0),
    ]
    expected += [("-.5E1", None, -5.0)]
    expected += [
        (text, None, None)
        for text in (
            "NaN",
            "inf",
            "1e999",
            "1,204",
            "1d",
            "0x1F",
            "\t2",
            "2\u0085",
            "٣",
            " ",
        )
    ]
    input_df = make_df(spark, "text string", [row[:1] for row in expected])
    assert (
        collect_tuples(
            input_df.select(
                "text", try_cast_value("text", "int"), try_cast_value("text", "double")
            )
        )
        == expected
    )


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    lines = ["" if i % 9 == 0 else f"line {i} " + "x" * (i % 40) for i in range(1, 400)]
    write_files(tmp_path, {"b.csv": "\r\n".join(lines), "a.csv": "first\nsecond\n"})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        scanned_df = scan_files(spark, str(tmp_path))
        assert scanned_df.select("_split").distinct().count() > 5
        actual = collect_tuples(number_lines(scanned_df), "file_id", "line_no", "line")
    assert_same_rows(
        actual,
        [
            (1, 1, "first"),
            (1, 2, "second"),
            *((2, *line) for line in enumerate(lines, start=1)),
        ],
    )


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    files = {
        "company/1.csv": "\ufeffticker,name\nA,First\nB,\n\nA,Second\n",
        "company/2.csv": 'public_listed,"name",ticker,naics_code\n,"Bee, Inc.",B,007\nx,Cee,C,1\n1,Dee,D\n',
        "company/3.csv": "ticker,name,remarks\nE,Eee,hello\n",
        "company/4.csv": "\nticker,name\nF,Eff\n",
    }
    validated_df = Delivery(spark, write_files(tmp_path, files)).screen(COMPANY)
    assert_same_rows(
        collect_tuples(
            get_accepted_records(validated_df),
            "ticker",
            "name",
            "naics_code",
            "sbti_validated",
            "public_listed",
        ),
        [("A", "First", None, 0, 1), ("B", "Bee, Inc.", "007", 0, None)],
    )
    assert_same_rows(
        collect_tuples(
            get_rejected_records(validated_df), "file_id", "line_no", "reason", "line"
        ),
        [
            (1, 3, "missing_value", "B,"),
            (1, 5, "repeated_key", "A,Second"),
            (2, 3, "bad_number", "x,Cee,C,1"),
            (2, 4, "ragged", "1,Dee,D"),
            (3, 2, "bad_header", "E,Eee,hello"),
            (4, 2, "bad_header", "ticker,name"),
            (4, 3, "bad_header", "F,Eff"),
        ],
    )


def test_supplied_ids_and_multiline_fields_are_preserved_when_enabled(spark, tmp_path):
    text = '\ufeffopp_id,opp_name\r\n40,"two\r\nlines"\r\n,no id\r\n\r\n40,same id\r\n7,last'
    folder = write_files(tmp_path, {"ideas.csv": text})
    delivery = Delivery(
        spark, folder, {"opportunity": "ideas.csv"}, supplied_ids=True, multiline=True
    )
    validated_df = delivery.screen(OPPORTUNITY)
    loaded_df = with_ids(get_accepted_records(validated_df), OPPORTUNITY)
    assert_same_rows(
        collect_tuples(loaded_df, "opp_id", "opp_name"),
        [(40, "two\r\nlines"), (41, "no id"), (7, "last")],
    )
    assert collect_tuples(get_rejected_records(validated_df), "line_no", "reason") == [
        (5, "repeated_key")
    ]


def test_surrogate_ids_are_stable_when_files_are_added(spark, tmp_path):
    def add_file_and_get_ids(file_id):
        write_files(tmp_path, {f"opportunity/file_id={file_id}/a.csv": "opp_name\nx\n"})
        loaded_df = with_ids(
            get_accepted_records(Delivery(spark, str(tmp_path)).screen(OPPORTUNITY)),
            OPPORTUNITY,
        )
        return dict(collect_tuples(loaded_df, "file_id", "opp_id"))

    initial_ids = add_file_and_get_ids(1)
    _ = add_file_and_get_ids(-1)
    final_ids = add_file_and_get_ids(2**62)
    assert final_ids[1] == initial_ids[1] and len(set(final_ids.values())) == 3


@pytest.mark.parametrize("second", [1, 2**32 + 1])
def test_colliding_file_ids_are_rejected(spark, tmp_path, second):
    paths = ["company/file_id=1/a.csv", f"company/file_id={second}/b.csv"]
    folder = write_files(tmp_path, dict.fromkeys(paths, "ticker,name\nA,Acme\n"))
    with pytest.raises(Exception, match="another file has the same number"):
        Delivery(spark, folder).screen(COMPANY)


def test_screen_returns_none_without_visible_files(spark, tmp_path):
    folder = write_files(tmp_path, {"company/_SUCCESS": "", "company/sub/.hidden": "x"})
    assert Delivery(spark, folder).screen(COMPANY) is None
    assert Delivery(spark, folder).screen(PILLAR_SCORE) is None


@pytest.mark.parametrize(
    ("quoted", "text"),
    [
        (
            False,
            'any header\nMilling,Carbon, 4,5,stale,dust, "fumes"\nMilling,Social,four,5,,\n',
        ),
        (
            True,
            'narrative,impact,likelihood,risk_type,stage\n"dust, ""fumes""",5,4,Carbon,Milling\n,5,four,,\n',
        ),
    ],
)
def test_grid_validation_preserves_narratives_and_recomputes_scores(
    spark, tmp_path, quoted, text
):
    validated_df = validate_grid_files(
        scan_files(spark, write_files(tmp_path, {"grid.csv": text})), quoted=quoted
    )
    assert collect_tuples(get_accepted_records(validated_df)) == [
        (1, 2, "Milling", "Carbon", 4, 5, 20, 'dust, "fumes"')
    ]
    assert collect_tuples(get_rejected_records(validated_df), "line_no", "reason") == [
        (3, "bad_number")
    ]


def test_reads_csv_with_inferred_schema(spark, tmp_path):
    df = read_inferred(
        spark, write_files(tmp_path, {"a.csv": 'ticker,e,total\n"A ""1""",85,84.7\n'})
    )
    assert df.dtypes == [("ticker", "string"), ("e", "int"), ("total", "double")]
    assert collect_tuples(df) == [('A "1"', 85, 84.7)]


def test_unpack_splits_large_file_into_chunks_with_headers(spark, tmp_path):
    lines = [
        (9, "d", 1, "head"),
        (9, "d", 2, "two"),
        (9, "d", 3, None),
        (9, "d", 4, "four"),
        (9, "d", 6, "six"),
    ]
    with large_input_settings(spark, rows_per_task=3):
        folder = unpack(
            make_df(spark, CSV_LINE, [*lines, (1, "other", 1, "x")]),
            ["d"],
            str(tmp_path / "files"),
        )
    chunks = {
        str(path.parent.relative_to(folder)): path.read_text()
        for path in Path(folder).rglob("part-*")
    }
    assert chunks == {
        "dataset=d/file_id=9/line_offset=0": "head\ntwo\n\nfour\n",
        "dataset=d/file_id=9/line_offset=3": "head\n\nsix\n",
    }


def _read_with_python_csv(parts) -> list[tuple]:
    buffers = (io.StringIO(part.read_bytes().decode(), newline="") for part in parts)
    return [
        tuple(row.values())
        for buffer in buffers
        for row in csv.DictReader(buffer, strict=True)
    ]


def test_csv_export_round_trip(spark, tmp_path):
    texts = [
        " padded ",
        'say "when"',
        "a,b",
        "lf\n",
        "cr\r\nlf",
        "\rcr\r",
        '"\r"',
        "slash\\",
        '\\"',
        "#1",
        "🌱",
        None,
    ]
    df = make_df(
        spark, "text string, n int", [(text, i) for i, text in enumerate([*texts, ""])]
    )
    write_csv(
        make_df(spark, "text string, n int", [("earlier export", 0)]), str(tmp_path)
    )
    with large_input_settings(spark, rows_per_task=3):
        parts = part_files(write_csv(df.orderBy("n"), str(tmp_path)))

    assert_same_rows(
        read_csv_export(spark, str(tmp_path), df.schema),
        list(zip([*texts, None], range(13))),
    )
    assert len(parts) > 3
    assert all(
        part.read_bytes().startswith(b"text,n\r\n") and part.suffix == ".csv"
        for part in parts
    )
    assert b"\r\n,11\r\n" in b"".join(part.read_bytes() for part in parts)
    assert _read_with_python_csv(parts) == [
        (text or "", str(i)) for i, text in enumerate([*texts, ""])
    ]


def test_csv_export_round_trips_all_short_strings_in_any_column(spark, tmp_path):
    rows = [(text, text, text) for text in _all_texts('a ,"\\\n\r\t#\0', 4)]
    df = make_df(spark, "first string, middle string, last string", rows)
    assert sorted(
        _read_with_python_csv(part_files(write_csv(df, str(tmp_path))))
    ) == sorted(rows)
    assert sorted(
        collect_tuples(read_csv_export(spark, str(tmp_path), df.schema)), key=str
    ) == sorted(rows, key=str)


def test_failed_write_leaves_published_table_unchanged(spark, tmp_path):
    folder = str(tmp_path)
    publish(spark.range(3), folder)
    with pytest.raises(Exception, match="disk on fire"):
        publish(
            spark.range(8).select(
                F.when(F.col("id") < 7, F.col("id")).otherwise(
                    F.raise_error("disk on fire")
                )
            ),
            folder,
        )
    assert_same_rows(read_published(spark, folder), [(0,), (1,), (2,)])
    publish(spark.range(1), folder)
    assert collect_tuples(read_published(spark, folder)) == [(0,)]
    assert [
        version.number for version in VersionedFolder(spark, folder).newest_first()
    ] == [2, 1]


def test_versions_are_ordered_by_number_and_require_success_marker(spark, tmp_path):
    paths = [
        "v00000009-ffffffff/_SUCCESS",
        "v00000010-00000000-note/_SUCCESS",
        "v00000002-aaaaaaaa/_SUCCESS",
    ]
    paths += ["v00000011-bbbbbbbb/part-0", "unrelated/_SUCCESS", "v00000012-cccccccc"]
    folder = VersionedFolder(spark, write_files(tmp_path, dict.fromkeys(paths, "")))
    assert [(version.number, version.label) for version in folder.newest_first()] == [
        (10, "note"),
        (9, None),
        (2, None),
    ]
    with pytest.raises(FileNotFoundError):
        VersionedFolder(spark, f"{tmp_path}/never written").current_path()


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        urlparse(checkpoint_dir).path in path
        for path in materialize(spark.range(1)).inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_files(spark):
    unscoped_df = materialize(spark.range(1))
    with scratch_scope(spark):
        scoped_files = run_concurrently(spark, materialize, [spark.range(2)])[
            0
        ].inputFiles()
    assert not any(Path(path.removeprefix("file://")).exists() for path in scoped_files)
    assert collect_tuples(unscoped_df) == [(0,)]


def test_session_defaults_persist_until_last_context_exits(spark):
    first_context, second_context = (
        session_defaults(spark, {"spark.scopeline.example": "on"}) for _ in range(2)
    )
    with ExitStack() as stack:
        with first_context:
            stack.enter_context(second_context)
        assert spark.conf.get("spark.scopeline.example") == "on"
    assert spark.conf.get("spark.scopeline.example", None) is None


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=spark_context, conf={}), "step")


def test_read_table_accepts_warehouse_as_data_dir(spark, tmp_path):
    write_files(tmp_path, {"company/unrelated.txt": ""})
    with pytest.raises(AnalysisException, match="company.parquet"):
        read_table(spark, str(tmp_path), COMPANY)
    warehouse = Warehouse(spark, str(tmp_path)).create()
    warehouse.replace(
        RISK_MATRIX, make_df(spark, RISK_MATRIX, [(1, "A", 2023, "s", "op")])
    )
    assert collect_tuples(read_table(spark, str(tmp_path), RISK_MATRIX)) == [
        (1, "A", 2023, "s", "op", None, None, None, None)
    ]
    assert read_table(spark, str(tmp_path), OPPORTUNITY).isEmpty()


def test_warehouse_rejects_database_registered_at_another_location(spark, tmp_path):
    Warehouse(spark, f"{tmp_path}/100% ours", "taken").create()
    Warehouse(spark, f"{tmp_path}/100% ours/", "taken")
    with pytest.raises(ValueError, match="already belongs"):
        Warehouse(spark, f"{tmp_path}/theirs", "taken")


def test_replace_years_rejects_year_in_shared_partition(spark, tmp_path):
    with pytest.raises(ValueError, match="replaced singly"):
        Warehouse(spark, str(tmp_path)).replace_years(
            SCOPE_EMISSIONS, make_df(spark, SCOPE_EMISSIONS, []), [0]
        )


@pytest.mark.parametrize("merged", [False, True], ids=["as_loaded", "after_a_merge"])
def test_year_filter_prunes_partitions(spark, tmp_path, merged):
    def make_emissions(*years):
        return make_df(
            spark, SCOPE_EMISSIONS, [(year, "A", year, 3, 1.0) for year in years]
        )

    warehouse = Warehouse(spark, f"{tmp_path}/100% ours").create()
    warehouse.replace(SCOPE_EMISSIONS, make_emissions(0, 2021, 2022, 2023))
    if merged:
        warehouse.replace_years(
            SCOPE_EMISSIONS, make_emissions(2022, 2023), [2022, 2023]
        )
    emissions_dfs = [
        warehouse.read(SCOPE_EMISSIONS),
        spark.table(warehouse.sql_name("scope_emissions")),
    ]
    assert all(
        collect_tuples(df.filter("reporting_year = 0"), "em_id") == [(0,)]
        for df in emissions_dfs
    )
    assert len(spark.catalog.listTables(warehouse.database, "scope_emissions*")) == 2

    # Corrupt the other years' files so the query fails unless their partitions are pruned.
    for part in tmp_path.glob("*/scope_emissions/*/year=*/part-*"):
        if part.parent.name != "year=2023":
            part.write_bytes(b"?" * part.stat().st_size)
    for df in (*emissions_dfs, spark.table(warehouse.sql_name("v_scope3_share"))):
        assert collect_tuples(
            df.filter("reporting_year = 2023"), "ticker", "reporting_year"
        ) == [("A", 2023)]


def test_views_reflect_reloads_and_can_be_recreated_in_new_database(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "first_life").create()
    assert spark.table("first_life.v_scope3_share").isEmpty()
    assert_same_rows(
        collect_tuples(warehouse.read(SASB_WEIGHTS), "pillar", "weight"),
        [("E", 0.4), ("S", 0.35), ("G", 0.25)],
    )

    warehouse.replace(COMPANY, make_df(spark, COMPANY, [("A", "Acme", "Town")]))
    warehouse.replace(
        PILLAR_SCORE,
        make_df(
            spark,
            PILLAR_SCORE,
            [(1, "A", 2022, 1, 1, 1, 5), (2, "A", 2023, 1, 1, 1, 6)],
        ),
    )
    warehouse.replace(
        SCOPE_EMISSIONS,
        make_df(spark, SCOPE_EMISSIONS, [(1, "A", 2023, 3, 6), (2, "A", 2023, 1, 2)]),
    )
    assert collect_tuples(spark.table("first_life.v_scope3_share")) == [
        ("A", 2023, 6.0, 8.0, 75.0)
    ]
    warehouse.replace(
        SCOPE_EMISSIONS, make_df(spark, SCOPE_EMISSIONS, [(1, "A", 2024, 1, 0)])
    )
    assert collect_tuples(spark.table("first_life.v_scope3_share")) == [
        ("A", 2024, 0.0, 0.0, None)
    ]
    risks = [
        (1, "A", 2023, "s", "env", 4, 5),
        (2, "A", 2023, "s", "op", 4, 4),
        (3, None, 2020, "s", "gov", 5, 5),
    ]
    warehouse.replace(RISK_MATRIX, make_df(spark, RISK_MATRIX, risks))
    warehouse.replace(SASB_WEIGHTS, make_df(spark, SASB_WEIGHTS, [("E", 1.0)]))

    Warehouse(spark, str(tmp_path), "second_life").create().create()
    assert collect_tuples(spark.table("second_life.v_latest_composite")) == [
        ("Acme", "Town", 6.0, 2023)
    ]
    assert collect_tuples(
        spark.table("second_life.v_top_hotspots"), "risk_type", "inherent_score"
    ) == [("gov", 25), ("env", 20)]
    assert collect_tuples(spark.table("second_life.sasb_weights")) == [("E", 1.0, None)]
