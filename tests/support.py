"""Helpers for building small test inputs and comparing results. All case data is synthetic."""

from __future__ import annotations

import csv
import datetime
import io
import json
import zipfile
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from caseloom.config import ClaimRule
from caseloom.queries.catalog import build_sql_statement
from caseloom.schema import LISTING_COLUMNS, OUTCOMES, TERMS
from caseloom.sources.store import Store
from caseloom.sources.warehouse import SCHEMAS

SIGNAL_RULE = ClaimRule(1, "signal_talk", 1, r"\bsignal\b", "Counts show no signal.")

_COLUMN_ALIASES = {
    "id": "safetyreportid",
    "expedited": "fulfillexpeditecriteria",
    "sex": "patient_patientsex",
    "age": "patient_patientonsetage",
    "unit": "patient_patientonsetageunit",
    "country": "occurcountry",
    "date": "receivedate",
    "terms": TERMS,
    "outcomes": OUTCOMES,
}
_VALID_ROW = {
    "dataset_id": 1,
    "id": "A",
    "serious": "serious",
    "expedited": "yes",
    "sex": "female",
    "age": "40",
    "unit": "year",
    "country": "norland",
    "date": "20250115",
    "receivedateformat": "102",
    "terms": "Ache",
    "outcomes": "fatal",
    "primarysource_qualification": "physician",
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def at(hours: float = 0) -> datetime.datetime:
    """Return the timestamp offset by ``hours`` from the start of 2025."""
    return datetime.datetime(2025, 1, 1) + datetime.timedelta(hours=hours)


def report_row(**changes) -> dict:
    """Build a listing row from valid defaults and overrides, which may use column aliases."""
    return {
        _COLUMN_ALIASES.get(name, name): value
        for name, value in (_VALID_ROW | changes).items()
    }


def dataset_row(dataset_id: int = 1, **changes) -> dict:
    """Build a row of the ``datasets`` table with optional overrides."""
    return {
        "dataset_id": dataset_id,
        "product_name": "Examplol",
        "report_type": "periodic",
        "source_sha256": f"{dataset_id:02x}" * 32,
        "limitations": [],
        "locked_at": at(),
    } | changes


def arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input table's schema; omitted fields are null."""
    fields = [field.split() for field in SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    return pa.Table.from_pylist(list(rows), schema)


def table(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping] = ()
) -> DataFrame:
    """Return the result of ``arrow_table`` as a Spark DataFrame."""
    return spark.createDataFrame(arrow_table(table_name, rows), SCHEMAS[table_name])


def listing(spark: SparkSession, *changes: Mapping) -> DataFrame:
    """Build a listing DataFrame with one ``report_row`` per set of overrides, in source order."""
    rows = [
        {"row_order": order} | report_row(**row)
        for order, row in enumerate(changes, start=1)
    ]
    return table(spark, "line_listing", rows)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or as scalars if only one column is given."""
    rows = sorted(
        (tuple(row) for row in df.select(*columns or "*").collect()),
        key=_nulls_first_key,
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def to_multiset(result: DataFrame | pa.Table) -> Counter:
    """Return the rows as a multiset, with doubles rounded to 12 significant digits."""
    result = result.toArrow() if isinstance(result, DataFrame) else result
    return Counter(
        zip(*(map(_round_if_float, column.to_pylist()) for column in result.columns))
    )


def run_reference_sql(
    query_name: str, data_dir: str, **table_overrides: pa.Table
) -> pa.Table:
    """Run a query's SQL in DuckDB on the tables in ``data_dir``, with optional table overrides."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            if table_name in table_overrides:
                connection.register(table_name, table_overrides[table_name])
            else:
                connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                    table_name
                )
        return connection.sql(build_sql_statement(query_name)).to_arrow_table()


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write the named input tables to ``folder`` as Parquet and return its path."""
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def read_folder_files(folder: Path, pattern: str = "**/*") -> dict[Path, bytes]:
    """Return the contents of matching files under ``folder``, keyed by relative path."""
    files = filter(Path.is_file, folder.glob(pattern))
    return {file.relative_to(folder): file.read_bytes() for file in files}


def read_report_text(folder: Path) -> str:
    """Read a dataset's report by concatenating the files listed in its manifest."""
    names = json.loads((folder / "manifest.json").read_text())["files"]
    return "".join((folder / name).read_bytes().decode() for name in names)


@contextmanager
def capture_executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list, populated on exit with the physical plan of each query run in the context."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_latest_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return executions.last().executionId() if executions.nonEmpty() else -1

    first_id = get_latest_execution_id() + 1
    yield plans
    new_executions = map(
        status_store.execution, range(first_id, get_latest_execution_id() + 1)
    )
    plans += [
        execution.get().physicalPlanDescription()
        for execution in new_executions
        if execution.isDefined()
    ]


@contextmanager
def spoiled(folder: Path) -> Iterator[None]:
    """Temporarily corrupt the Parquet files under ``folder``, excluding arrival logs."""
    files = [
        file for file in folder.rglob("*.parquet") if file.parent.name != "_arrivals"
    ]
    original_contents = {file: file.read_bytes() for file in files if file.is_file()}
    for file in original_contents:
        file.write_text("spoiled on purpose")
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


class CrashAfterCommitStore(Store):
    """Store that fails right after a commit, before the job or Spark records its completion."""

    @contextmanager
    def commit(self, batch_id=-1):
        with super().commit(batch_id) as commit:
            yield commit
        raise InterruptedError("stopped by the test")


def to_csv_bytes(
    rows: Iterable[Mapping], columns: Sequence[str] = LISTING_COLUMNS
) -> bytes:
    """Serialize listing rows as CSV."""
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, columns, extrasaction="ignore")
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue().encode()


def to_workbook_bytes(
    rows: Iterable[Mapping], columns: Sequence[str] = LISTING_COLUMNS
) -> bytes:
    """Serialize listing rows as an XLSX workbook with inline strings."""

    def to_row_xml(cells: Iterable[str | None]) -> str:
        texts = (escape(cell or "") for cell in cells)
        return (
            f"<row>{''.join(f'<c><is><t>{text}</t></is></c>' for text in texts)}</row>"
        )

    return workbook(
        to_row_xml(columns) + "".join(to_row_xml(map(row.get, columns)) for row in rows)
    )


def workbook(rows_xml: str, shared_strings_xml: str = "") -> bytes:
    """Build an XLSX workbook whose first tab is stored second, after an unrelated sheet."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    parts = {
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{rels_ns}"><sheets>'
        '<sheet name="Cases" sheetId="2" r:id="b"/><sheet name="Notes" sheetId="1" r:id="a"/>'
        "</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": "<Relationships>"
        f'<Relationship Id="a" Type="{rels_ns}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="b" Type="{rels_ns}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
        f'<Relationship Id="c" Type="{rels_ns}/sharedStrings" Target="sharedStrings.xml"/>'
        "</Relationships>",
        "xl/worksheets/sheet1.xml": f"<worksheet {main_xmlns}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {main_xmlns}>"
        f"<sheetData>{rows_xml}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{shared_strings_xml}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def _round_if_float(value):
    return float(f"{value:.12g}") if isinstance(value, float) else value


def _nulls_first_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]
