"""Table definitions for the star schema around ``company`` and its raw inputs."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class Table:
    """A table's ordered columns and the constraints enforced on load.

    ``key`` is the unique key column. A ``surrogate`` key is generated on load rather than
    supplied by the source. ``defaults`` provides values for columns missing from a file's header.
    """

    name: str
    columns: Mapping[str, str]
    key: str | None = None
    surrogate: bool = False
    required: tuple[str, ...] = ()
    defaults: Mapping[str, int] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    @property
    def content(self) -> list[str]:
        """Column names, excluding any surrogate key."""
        return [
            name for name in self.columns if not (self.surrogate and name == self.key)
        ]

    def with_own_ids(self, *, required: bool = False) -> "Table":
        """Return a copy whose key is supplied by the source. ``required`` makes the key mandatory."""
        return replace(
            self,
            surrogate=False,
            required=(self.key, *self.required) if required else self.required,
        )


COMPANY = Table(
    "company",
    {
        "ticker": "string",
        "name": "string",
        "hq_city": "string",
        "hq_state": "string",
        "naics_code": "string",
        "sbti_validated": "int",
        "revenue_usd_bn": "double",
        "employees": "int",
        "public_listed": "int",
    },
    key="ticker",
    required=("ticker", "name"),
    defaults={"sbti_validated": 0, "public_listed": 1},
)

PILLAR_SCORE = Table(
    "pillar_score",
    {
        "score_id": "bigint",
        "ticker": "string",
        "reporting_year": "int",
        "pillar_e": "double",
        "pillar_s": "double",
        "pillar_g": "double",
        "composite": "double",
        "source": "string",
        "assurance": "string",
    },
    key="score_id",
    surrogate=True,
    required=("reporting_year",),
)

SCOPE_EMISSIONS = Table(
    "scope_emissions",
    {
        "em_id": "bigint",
        "ticker": "string",
        "reporting_year": "int",
        "scope": "int",
        "co2e_mt_million": "double",
        "source_disclosure": "string",
        "third_party_verified": "int",
    },
    key="em_id",
    surrogate=True,
    required=("reporting_year", "scope", "co2e_mt_million"),
    defaults={"third_party_verified": 0},
)

SUPPLIER_AUDIT = Table(
    "supplier_audit",
    {
        "audit_id": "bigint",
        "ticker": "string",
        "reporting_year": "int",
        "pass_rate_pct": "double",
        "suppliers_total": "int",
        "suppliers_flagged_high_risk": "int",
        "suppliers_remediated": "int",
    },
    key="audit_id",
    surrogate=True,
    required=("reporting_year",),
)

RISK_MATRIX = Table(
    "risk_matrix",
    {
        "risk_id": "bigint",
        "ticker": "string",
        "reporting_year": "int",
        "stage": "string",
        "risk_type": "string",
        "likelihood": "int",
        "impact": "int",
        "residual_score": "int",
        "narrative": "string",
    },
    key="risk_id",
    surrogate=True,
    required=("reporting_year", "stage", "risk_type"),
)

OPPORTUNITY = Table(
    "opportunity",
    {
        "opp_id": "bigint",
        "ticker": "string",
        "risk_id": "bigint",
        "opp_name": "string",
        "impact_class": "string",
        "quantified_value_usd_m": "double",
        "quantified_pct_reduction": "double",
        "framework_alignment": "string",
        "recommended_action": "string",
        "owner_function": "string",
    },
    key="opp_id",
    surrogate=True,
    required=("opp_name",),
)

SASB_WEIGHTS = Table(
    "sasb_weights",
    {"pillar": "string", "weight": "double", "rationale": "string"},
    key="pillar",
    required=("pillar", "weight"),
)

RISK_CELLS = Table(
    "risk_cells",
    {
        "grid_id": "bigint",
        "cell_no": "int",
        "stage": "string",
        "risk_type": "string",
        "likelihood": "int",
        "impact": "int",
        "narrative": "string",
    },
    required=("grid_id", "cell_no"),
)

RISK_REGISTER = Table(
    "risk_register",
    {
        "entry_id": "bigint",
        "risk": "string",
        "tcfd_class": "string",
        "opportunity": "string",
        "quantified_value": "string",
        "action": "string",
    },
    key="entry_id",
    surrogate=True,
)

DISCLOSURE_FEED = Table(
    "disclosure_feed",
    {
        "disclosure_id": "bigint",
        "provider": "string",
        "ticker": "string",
        "facility_id": "bigint",
        "reporting_year": "int",
        "scope": "int",
        "amount": "double",
        "unit": "string",
        "assurance": "string",
        "withdrawn": "boolean",
        "filed_at": "timestamp",
        "received_at": "timestamp",
    },
    required=("disclosure_id", "provider", "withdrawn", "filed_at", "received_at"),
)

UNIT_FACTOR = Table(
    "unit_factor",
    {"unit": "string", "factor": "double"},
    key="unit",
    required=("unit", "factor"),
)

CSV_LINE = Table(
    "csv_line",
    {"file_id": "bigint", "dataset": "string", "line_no": "int", "line": "string"},
    required=("file_id", "dataset", "line_no"),
)

# Same archive format as ``csv_line``, for files with source-supplied IDs.
LINKED_CSV_LINE = replace(CSV_LINE, name="linked_csv_line")

FACT_TABLES = (PILLAR_SCORE, SCOPE_EMISSIONS, SUPPLIER_AUDIT, RISK_MATRIX, OPPORTUNITY)
BATCH_TABLES = (COMPANY, PILLAR_SCORE, SCOPE_EMISSIONS, SUPPLIER_AUDIT)
STAR_SCHEMA = (COMPANY, *FACT_TABLES, SASB_WEIGHTS)
ALL_TABLES = (
    *STAR_SCHEMA,
    RISK_CELLS,
    RISK_REGISTER,
    DISCLOSURE_FEED,
    UNIT_FACTOR,
    CSV_LINE,
    LINKED_CSV_LINE,
)

COMPANY_YEAR = ("ticker", "reporting_year")
