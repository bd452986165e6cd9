"""Allowed values for the schema's categorical columns, and normalization of variant spellings."""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from scopeline.functions.columns import ColumnOrName

# The values that the schema documents for its text columns.
ASSURANCE_LEVELS = ("Third-party", "Management estimate", "Synthesized")
IMPACT_CLASSES = ("High", "Medium", "Low")
FRAMEWORKS = ("TCFD", "SASB", "SBTi")

# Risk taxonomy: maps each code to the long name used by analysts.
RISK_TYPES = {
    "env": "Environmental",
    "carbon": "Carbon",
    "social": "Social",
    "gov": "Governance",
    "op": "Operational",
}


def normalize_text(text: ColumnOrName) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters only."""
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)


def _map_to_canonical(text: ColumnOrName, aliases: Mapping[str, str]) -> Column:
    entries = [
        F.lit(item)
        for alias, canonical in aliases.items()
        for item in (alias, canonical)
    ]
    return F.try_element_at(F.create_map(*entries), normalize_text(text))


def risk_code(risk_type: ColumnOrName = "risk_type") -> Column:
    """Map a code or long name to its taxonomy code, ignoring case. Unknown values map to null."""
    aliases = {
        alias: code
        for code, name in RISK_TYPES.items()
        for alias in (code, name.lower())
    }
    return _map_to_canonical(risk_type, aliases)


def assurance_tag(assurance: ColumnOrName = "assurance") -> Column:
    """Return the canonical assurance level, ``Untagged`` if null or blank, or ``Other`` if unrecognized."""
    aliases = {level.lower(): level for level in ASSURANCE_LEVELS} | {"": "Untagged"}
    return F.coalesce(
        _map_to_canonical(F.coalesce(assurance, F.lit("")), aliases), F.lit("Other")
    )
