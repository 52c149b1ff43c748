"""Parse delivered CSV files, held as lines, into typed bronze rows and rejects.

A delivery is a folder holding patients.csv, encounters.csv, conditions.csv,
organizations.csv and payers.csv.  Its lines arrive as rows
(file_name, line_no, line).  Rules, applied per line with built-in Spark
expressions (no Python per row, so parsing is spread over all tasks):

* line 1 of each file is a header and is skipped whatever its text;
* one trailing carriage return is removed (CRLF files are accepted);
* fields are split at every comma - quotes are ordinary characters;
* a line must have exactly as many fields as the table has columns;
* an empty field is NULL; text is kept verbatim within its declared width;
* dates are yyyy-MM-dd on the calendar; timestamps are
  yyyy-MM-ddTHH:mm:ss with optional fraction and optional Z, kept as the
  written wall-clock time; doubles are plain decimals (no exponent, NaN,
  Inf or suffix); whole numbers are plain integers within 32 bits.

A rejected line names the first failing column in file order, with reason
'too_long' (text over its width), 'bad_value' (unconvertible) or
'field_count' (wrong number of fields, no column).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.schemas import BRONZE, TABLE_ORDER, TableSpec

# Full-value patterns; \z anchors at the very end (Java's $ also matches before a final \r).
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?\z"
DOUBLE_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
INT_PATTERN = r"^-?[0-9]+\z"

REJECT_COLUMNS = ["file_name", "line_no", "line", "reason", "column_name"]


def delivery_of(file_name: Column) -> Column:
    """The delivery folder of a file: its name up to the last '/'."""
    return F.regexp_extract(file_name, r"^(.*)/[^/]*\z", 1)


def _lit(text: str) -> str:
    """A Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


_PATTERNS = {"date": DATE_PATTERN, "timestamp": TIMESTAMP_PATTERN, "double": DOUBLE_PATTERN, "int": INT_PATTERN}


def _typed_sql(field: str, kind: str) -> str:
    """SQL of a field's converted value (NULL when empty or unconvertible)."""
    if kind == "string":
        return field
    if kind == "timestamp":
        return f"try_cast(regexp_replace({field}, {_lit(r'Z\z')}, '') AS timestamp_ntz)"
    return f"try_cast({field} AS {kind})"


def _fails_sql(field: str, value: str, kind: str, width: int | None) -> str:
    """SQL that is true when a non-empty field breaks its column's rule."""
    if kind == "string":
        return f"coalesce(char_length({field}) > {width}, false)"
    return (f"coalesce({field} IS NOT NULL AND (NOT ({field} RLIKE {_lit(_PATTERNS[kind])}) "
            f"OR {value} IS NULL), false)")


def parse_lines(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Every line of files of one kind, parsed.

    Output: file_name, line_no, line (without trailing CR), is_header, reason and
    column_name (NULL when accepted or a header), is_accepted, then the typed
    columns (NULL unless the line is accepted).  Built as narrow projections
    (split fields, convert, check, verdict) so each stays small enough for
    generated code; the expressions are generated from the table spec.
    """
    cols = spec.columns
    n = len(cols)
    split = lines.selectExpr(
        "file_name", "line_no", f"regexp_replace(line, {_lit(r'\r\z')}, '') AS line").selectExpr(
        "file_name", "line_no", "line", "line_no = 1 AS is_header", "split(line, ',', -1) AS _parts")
    fields = split.selectExpr(
        "file_name", "line_no", "line", "is_header", f"size(_parts) = {n} AS _count_ok",
        *[f"nullif(try_element_at(_parts, {i + 1}), '') AS _f{i}" for i in range(n)])
    typed = fields.selectExpr(
        "file_name", "line_no", "line", "is_header", "_count_ok", *[f"_f{i}" for i in range(n)],
        *[f"{_typed_sql(f'_f{i}', c.kind)} AS _v{i}" for i, c in enumerate(cols)])
    checked = typed.selectExpr(
        "file_name", "line_no", "line", "is_header", "_count_ok", *[f"_v{i}" for i in range(n)],
        *[f"{_fails_sql(f'_f{i}', f'_v{i}', c.kind, c.width)} AS _x{i}" for i, c in enumerate(cols)])
    first_column = "CASE " + " ".join(f"WHEN _x{i} THEN {_lit(c.name)}" for i, c in enumerate(cols)) + " END"
    first_reason = "CASE " + " ".join(
        f"WHEN _x{i} THEN {_lit('too_long' if c.kind == 'string' else 'bad_value')}" for i, c in enumerate(cols)) \
        + " END"
    accepted = "(NOT is_header AND _count_ok AND NOT (" + " OR ".join(f"_x{i}" for i in range(n)) + "))"
    judged = checked.selectExpr(
        "*",
        f"CASE WHEN is_header THEN NULL WHEN NOT _count_ok THEN 'field_count' ELSE {first_reason} END AS reason",
        f"CASE WHEN is_header OR NOT _count_ok THEN NULL ELSE {first_column} END AS column_name",
        f"{accepted} AS is_accepted")
    return judged.selectExpr(
        "file_name", "line_no", "line", "is_header", "reason", "column_name", "is_accepted",
        *[f"CAST(CASE WHEN is_accepted THEN _v{i} END AS {c.spark_type.simpleString()}) AS `{c.name}`"
          for i, c in enumerate(cols)])


def lines_of_kind(lines: DataFrame, kind: str) -> DataFrame:
    return lines.filter(F.col("file_name").endswith(f"/{kind}.csv"))


def _keep(parsed: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """Rows of `parsed` meeting `condition`, as `columns`.

    Written as a one-row explode rather than a filter: Catalyst pushes filters below
    projections by inlining them, which would repeat every field's parsing inside the
    predicate and overflow the size limit of generated code for wide files.
    """
    row = F.explode(F.when(condition, F.array(F.struct(*columns)))).alias("_row")
    return parsed.select(row).select("_row.*")


def accepted_rows(parsed: DataFrame, spec: TableSpec) -> DataFrame:
    """Typed rows of accepted data lines: file_name, line_no, then the table's columns."""
    return _keep(parsed, F.col("is_accepted"), ["file_name", "line_no", *spec.names])


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Rejected data lines: file_name, line_no, line, reason, column_name."""
    return _keep(parsed, ~F.col("is_header") & ~F.col("is_accepted"), REJECT_COLUMNS)


def read_export(lines: DataFrame, kind: str) -> DataFrame:
    """Accepted rows of every delivered file of one kind ('patients', 'encounters', ...)."""
    spec = BRONZE[kind]
    return accepted_rows(parse_lines(lines_of_kind(lines, kind), spec), spec)


def export_rejects(lines: DataFrame) -> DataFrame:
    """Rejected data lines of all five kinds of file, each with its reason and first failing column."""
    out = None
    for kind in TABLE_ORDER:
        r = rejected_lines(parse_lines(lines_of_kind(lines, kind), BRONZE[kind]))
        out = r if out is None else out.unionByName(r)
    return out


def run_read_export(spark, tables_dir: str, kind: str) -> DataFrame:
    from carelake.sources.tables import read_export_lines

    return read_export(read_export_lines(spark, tables_dir), kind)


def run_read_patients_export(spark, tables_dir: str) -> DataFrame:
    return run_read_export(spark, tables_dir, "patients")


def run_read_encounters_export(spark, tables_dir: str) -> DataFrame:
    return run_read_export(spark, tables_dir, "encounters")


def run_read_conditions_export(spark, tables_dir: str) -> DataFrame:
    return run_read_export(spark, tables_dir, "conditions")


def run_read_organizations_export(spark, tables_dir: str) -> DataFrame:
    return run_read_export(spark, tables_dir, "organizations")


def run_read_payers_export(spark, tables_dir: str) -> DataFrame:
    return run_read_export(spark, tables_dir, "payers")


def run_export_rejects(spark, tables_dir: str) -> DataFrame:
    from carelake.sources.tables import read_export_lines

    return export_rejects(read_export_lines(spark, tables_dir))


# ---------------------------------------------------------------------------- reference SQL (DuckDB)

_DUCK_PATTERNS = {
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "timestamp": "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?Z?",
    "double": "-?[0-9]+([.][0-9]+)?",
    "int": "-?[0-9]+",
}
_DUCK_TYPES = {"date": "DATE", "timestamp": "TIMESTAMP", "double": "DOUBLE", "int": "INTEGER"}


def _duck_value(f: str, kind: str) -> str:
    if kind == "string":
        return f
    if kind == "timestamp":
        return f"try_cast(regexp_replace({f}, 'Z$', '') AS TIMESTAMP)"
    return f"try_cast({f} AS {_DUCK_TYPES[kind]})"


def _duck_fails(f: str, kind: str, width: int | None) -> str:
    if kind == "string":
        return f"coalesce(length({f}) > {width}, false)"
    return (f"({f} IS NOT NULL AND (NOT regexp_full_match({f}, '{_DUCK_PATTERNS[kind]}') "
            f"OR {_duck_value(f, kind)} IS NULL))")


def _parsed_sql(kind: str) -> str:
    spec = BRONZE[kind]
    n = len(spec.columns)
    fields = ",\n    ".join(
        f"CASE WHEN parts[{i + 1}] = '' THEN NULL ELSE parts[{i + 1}] END AS f{i + 1}" for i in range(n))
    fails = ",\n    ".join(
        f"{_duck_fails(f'f{i + 1}', c.kind, c.width)} AS x{i + 1}" for i, c in enumerate(spec.columns))
    first = " ".join(f"WHEN x{i + 1} THEN '{c.name}'" for i, c in enumerate(spec.columns))
    why = " ".join(f"WHEN x{i + 1} THEN '{'too_long' if c.kind == 'string' else 'bad_value'}'"
                   for i, c in enumerate(spec.columns))
    return f"""(
  WITH l AS (
    SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS line FROM export_lines
    WHERE file_name LIKE '%/{kind}.csv' AND line_no <> 1
  ), c AS (
    SELECT file_name, line_no, line, len(string_split(line, ',')) AS n, string_split(line, ',') AS parts FROM l
  ), f AS (
    SELECT file_name, line_no, line, n,
    {fields}
    FROM c
  ), x AS (
    SELECT *,
    {fails}
    FROM f
  )
  SELECT *, CASE WHEN n <> {n} THEN 'field_count' ELSE CASE {why} END END AS reason,
    CASE WHEN n <> {n} THEN NULL ELSE CASE {first} END END AS column_name
  FROM x
)"""


def _accepted_sql(kind: str) -> str:
    spec = BRONZE[kind]
    cols = ", ".join(f"{_duck_value(f'f{i + 1}', c.kind)} AS \"{c.name}\"" for i, c in enumerate(spec.columns))
    return f"SELECT file_name, line_no, {cols} FROM {_parsed_sql(kind)} p WHERE reason IS NULL"


READ_PATIENTS_EXPORT_SQL = _accepted_sql("patients")
READ_ENCOUNTERS_EXPORT_SQL = _accepted_sql("encounters")
READ_CONDITIONS_EXPORT_SQL = _accepted_sql("conditions")
READ_ORGANIZATIONS_EXPORT_SQL = _accepted_sql("organizations")
READ_PAYERS_EXPORT_SQL = _accepted_sql("payers")
EXPORT_REJECTS_SQL = "\nUNION ALL\n".join(
    f"SELECT file_name, line_no, line, reason, column_name FROM {_parsed_sql(k)} p WHERE reason IS NOT NULL"
    for k in TABLE_ORDER)
