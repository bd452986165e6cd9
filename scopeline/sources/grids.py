"""Parsing and validation of risk grid files. Most are hand-edited and end in an unquoted free-text column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scopeline.functions.columns import any_of, first_matching_label
from scopeline.functions.fields import try_cast_value
from scopeline.functions.scoring import exact_inherent_score
from scopeline.sources.lines import is_record, number_lines
from scopeline.sources.records import POSITION, validate_files
from scopeline.tables import RISK_CELLS, Table

# The score in a file is entered manually and can be stale. It is recomputed, so any string is accepted.
GRID_FILE = Table(
    RISK_CELLS.name,
    {
        "stage": "string",
        "risk_type": "string",
        "likelihood": "int",
        "impact": "int",
        "inherent_score": "string",
        "narrative": "string",
    },
)


def validate_grid_files(raw_lines: DataFrame, *, quoted: bool = False) -> DataFrame:
    """Validate the records of scanned grid files and recompute their inherent scores.

    Fields are parsed by position, splitting on the first five commas only, so a narrative
    keeps its commas and quotes. ``quoted`` files are standard CSV and are parsed by header name.
    """
    records = (
        validate_files(raw_lines, GRID_FILE)
        if quoted
        else _validate_by_position(raw_lines)
    )
    rescored = records.withColumn("inherent_score", exact_inherent_score())
    return rescored.select(
        "source_file", *POSITION, *GRID_FILE.columns, "reason", "line"
    )


def _validate_by_position(raw_lines: DataFrame) -> DataFrame:
    columns = GRID_FILE.columns
    raw_values = {
        name: F.nullif(F.get("_fields", i), F.lit("")) for i, name in enumerate(columns)
    }
    ratings = {
        name: try_cast_value(name, dtype)
        for name, dtype in columns.items()
        if dtype != "string"
    }
    reasons = {
        "ragged": F.array_size("_fields") < len(columns),
        "bad_number": any_of(
            F.col(name).isNotNull() & rating.isNull()
            for name, rating in ratings.items()
        ),
    }
    validated = (
        raw_lines.withColumn("_fields", F.split("line", ",", len(columns)))
        .withColumns(raw_values)
        .withColumns({**ratings, "reason": first_matching_label(reasons)})
        .drop("_fields")
    )
    return number_lines(validated).filter(is_record())
