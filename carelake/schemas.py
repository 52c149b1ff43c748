"""Table specifications for the bronze (raw) and silver (cleaned) layers.

A spec lists columns in file order with their Spark type and, for text,
the declared width in characters.  Bronze specs double as the parsing rules
for delivered CSV files; silver widths are checked before a silver load, and
the stored tables of both layers refuse longer text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Silver column that tells when a row was loaded.
LOAD_TIME_COLUMN = "dwh_create_date"


@dataclass(frozen=True)
class Column:
    name: str
    kind: str  # 'string', 'date', 'timestamp', 'double' or 'int'
    width: int | None = None

    @property
    def spark_type(self) -> T.DataType:
        return SPARK_TYPES[self.kind]


SPARK_TYPES: dict[str, T.DataType] = {
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp": T.TimestampNTZType(),
    "double": T.DoubleType(),
    "int": T.IntegerType(),
}


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    required: tuple[str, ...] = ()

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.spark_type, True) for c in self.columns])

    def ddl(self) -> str:
        return ", ".join(f"`{c.name}` {c.spark_type.simpleString()}" for c in self.columns)

    def table_ddl(self) -> str:
        """Columns of a stored table: text of its declared width, and a load time that defaults to the current time."""
        def column(c: Column) -> str:
            if c.kind == "string":
                return f"`{c.name}` varchar({c.width})"
            default = " DEFAULT localtimestamp()" if c.name == LOAD_TIME_COLUMN else ""
            return f"`{c.name}` {c.spark_type.simpleString()}{default}"

        return ", ".join(map(column, self.columns))

    def column(self, name: str) -> Column:
        return next(c for c in self.columns if c.name == name)


def _s(name: str, width: int) -> Column:
    return Column(name, "string", width)


def _t(name: str, kind: str) -> Column:
    return Column(name, kind)


# Bronze layer: one table per delivered file, columns in file order.
BRONZE_PATIENTS = TableSpec("patients", (
    _s("Id", 50), _t("BIRTHDATE", "date"), _t("DEATHDATE", "date"), _s("SSN", 20),
    _s("DRIVERS", 20), _s("PASSPORT", 20), _s("PREFIX", 10), _s("FIRST", 50), _s("MIDDLE", 50),
    _s("LAST", 50), _s("SUFFIX", 10), _s("MAIDEN", 50), _s("MARITAL", 5), _s("RACE", 50),
    _s("ETHNICITY", 50), _s("GENDER", 5), _s("BIRTHPLACE", 100), _s("ADDRESS", 100),
    _s("CITY", 50), _s("STATE", 50), _s("COUNTY", 50), _s("FIPS", 20), _s("ZIP", 20),
    _t("LAT", "double"), _t("LON", "double"), _t("HEALTHCARE_EXPENSES", "double"),
    _t("HEALTHCARE_COVERAGE", "double"), _t("INCOME", "double"),
), required=("Id",))

BRONZE_ENCOUNTERS = TableSpec("encounters", (
    _s("Id", 50), _t("START", "timestamp"), _t("STOP", "timestamp"), _s("PATIENT", 50),
    _s("ORGANIZATION", 50), _s("PROVIDER", 50), _s("PAYER", 50), _s("ENCOUNTERCLASS", 50),
    _s("CODE", 50), _s("DESCRIPTION", 200), _t("BASE_ENCOUNTER_COST", "double"),
    _t("TOTAL_CLAIM_COST", "double"), _t("PAYER_COVERAGE", "double"), _s("REASONCODE", 50),
    _s("REASONDESCRIPTION", 200),
), required=("Id", "PATIENT"))

BRONZE_CONDITIONS = TableSpec("conditions", (
    _t("START", "date"), _t("STOP", "date"), _s("PATIENT", 50), _s("ENCOUNTER", 50),
    _s("SYSTEM", 100), _s("CODE", 50), _s("DESCRIPTION", 200),
), required=("PATIENT", "ENCOUNTER"))

BRONZE_ORGANIZATIONS = TableSpec("organizations", (
    _s("Id", 50), _s("NAME", 200), _s("ADDRESS", 200), _s("CITY", 50), _s("STATE", 50),
    _s("ZIP", 20), _t("LAT", "double"), _t("LON", "double"), _s("PHONE", 50),
    _t("REVENUE", "double"), _t("UTILIZATION", "int"),
), required=("Id",))

BRONZE_PAYERS = TableSpec("payers", (
    _s("Id", 50), _s("NAME", 100), _s("OWNERSHIP", 50), _s("ADDRESS", 200), _s("CITY", 50),
    _s("STATE_HEADQUARTERED", 50), _s("ZIP", 20), _s("PHONE", 50), _t("AMOUNT_COVERED", "double"),
    _t("AMOUNT_UNCOVERED", "double"), _t("REVENUE", "double"), _t("COVERED_ENCOUNTERS", "int"),
    _t("UNCOVERED_ENCOUNTERS", "int"), _t("COVERED_MEDICATIONS", "int"),
    _t("UNCOVERED_MEDICATIONS", "int"), _t("COVERED_PROCEDURES", "int"),
    _t("UNCOVERED_PROCEDURES", "int"), _t("COVERED_IMMUNIZATIONS", "int"),
    _t("UNCOVERED_IMMUNIZATIONS", "int"), _t("UNIQUE_CUSTOMERS", "int"), _t("QOLS_AVG", "double"),
    _t("MEMBER_MONTHS", "int"),
), required=("Id",))

# Silver layer: cleaned tables, each ending with the load timestamp.
SILVER_PATIENTS = TableSpec("patients", (
    _s("Id", 50), _t("BIRTHDATE", "date"), _t("DEATHDATE", "date"), _s("FIRST", 50), _s("LAST", 50),
    _s("MARITAL_STATUS", 20), _s("RACE", 50), _s("ETHNICITY", 50), _s("GENDER", 10), _s("CITY", 50),
    _s("STATE", 50), _s("ZIP", 20), _t("HEALTHCARE_EXPENSES", "double"),
    _t("HEALTHCARE_COVERAGE", "double"), _t("INCOME", "double"), _t(LOAD_TIME_COLUMN, "timestamp"),
))

SILVER_ENCOUNTERS = TableSpec("encounters", (
    _s("Id", 50), _t("START", "timestamp"), _t("STOP", "timestamp"), _s("PATIENT", 50),
    _s("ORGANIZATION", 50), _s("PAYER", 50), _s("ENCOUNTERCLASS", 20), _s("DESCRIPTION", 200),
    _t("BASE_ENCOUNTER_COST", "double"), _t("TOTAL_CLAIM_COST", "double"),
    _t("PAYER_COVERAGE", "double"), _t(LOAD_TIME_COLUMN, "timestamp"),
))

SILVER_CONDITIONS = TableSpec("conditions", (
    _t("START", "date"), _t("STOP", "date"), _s("PATIENT", 50), _s("ENCOUNTER", 50), _s("CODE", 50),
    _s("DESCRIPTION", 200), _t(LOAD_TIME_COLUMN, "timestamp"),
))

SILVER_ORGANIZATIONS = TableSpec("organizations", (
    _s("Id", 50), _s("NAME", 200), _s("CITY", 50), _s("STATE", 50), _s("ZIP", 20),
    _t("UTILIZATION", "int"), _t(LOAD_TIME_COLUMN, "timestamp"),
))

SILVER_PAYERS = TableSpec("payers", (
    _s("Id", 50), _s("NAME", 100), _s("OWNERSHIP", 50), _t("AMOUNT_COVERED", "double"),
    _t("AMOUNT_UNCOVERED", "double"), _t("COVERED_ENCOUNTERS", "int"),
    _t("UNCOVERED_ENCOUNTERS", "int"), _t("UNIQUE_CUSTOMERS", "int"),
    _t(LOAD_TIME_COLUMN, "timestamp"),
))

# Load order of both layers.
TABLE_ORDER = ("patients", "encounters", "conditions", "organizations", "payers")

BRONZE = {s.name: s for s in (BRONZE_PATIENTS, BRONZE_ENCOUNTERS, BRONZE_CONDITIONS,
                              BRONZE_ORGANIZATIONS, BRONZE_PAYERS)}
SILVER = {s.name: s for s in (SILVER_PATIENTS, SILVER_ENCOUNTERS, SILVER_CONDITIONS,
                              SILVER_ORGANIZATIONS, SILVER_PAYERS)}
