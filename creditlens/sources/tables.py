"""The eight raw loan tables: names, loading and schema checks."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

log = logging.getLogger(__name__)

KEY = "SK_ID_CURR"
LABEL = "TARGET"

# The raw tables the scoring job reads, in load order.
RAW_TABLES = [
    "application_train",
    "application_test",
    "bureau",
    "bureau_balance",
    "previous_application",
    "installments_payments",
    "pos_cash_balance",
    "credit_card_balance",
]

# History tables that feed the per-applicant rollups.
HISTORY_TABLES = [
    "bureau",
    "previous_application",
    "installments_payments",
    "pos_cash_balance",
    "credit_card_balance",
]

# Columns each table must carry for the feature job, with the kind of type
# each needs ("numeric" or "text"). Names match exactly, case included.
REQUIRED_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "application_train": [
        ("SK_ID_CURR", "numeric"), ("TARGET", "numeric"), ("DAYS_BIRTH", "numeric"),
        ("DAYS_EMPLOYED", "numeric"), ("AMT_CREDIT", "numeric"), ("AMT_ANNUITY", "numeric"),
        ("AMT_INCOME_TOTAL", "numeric"), ("CNT_FAM_MEMBERS", "numeric"),
        ("EXT_SOURCE_1", "numeric"), ("EXT_SOURCE_2", "numeric"), ("EXT_SOURCE_3", "numeric"),
    ],
    "application_test": [
        ("SK_ID_CURR", "numeric"), ("DAYS_BIRTH", "numeric"),
        ("DAYS_EMPLOYED", "numeric"), ("AMT_CREDIT", "numeric"), ("AMT_ANNUITY", "numeric"),
        ("AMT_INCOME_TOTAL", "numeric"), ("CNT_FAM_MEMBERS", "numeric"),
        ("EXT_SOURCE_1", "numeric"), ("EXT_SOURCE_2", "numeric"), ("EXT_SOURCE_3", "numeric"),
    ],
    "bureau": [
        ("SK_ID_CURR", "numeric"), ("CREDIT_ACTIVE", "text"), ("DAYS_CREDIT", "numeric"),
        ("AMT_CREDIT_SUM", "numeric"),
    ],
    "previous_application": [
        ("SK_ID_CURR", "numeric"), ("NAME_CONTRACT_STATUS", "text"),
        ("AMT_APPLICATION", "numeric"), ("AMT_CREDIT", "numeric"),
    ],
    "installments_payments": [
        ("SK_ID_CURR", "numeric"), ("DAYS_ENTRY_PAYMENT", "numeric"),
        ("DAYS_INSTALMENT", "numeric"), ("AMT_PAYMENT", "numeric"), ("AMT_INSTALMENT", "numeric"),
    ],
    "pos_cash_balance": [("SK_ID_CURR", "numeric"), ("SK_DPD", "numeric")],
    "credit_card_balance": [
        ("SK_ID_CURR", "numeric"), ("AMT_BALANCE", "numeric"),
        ("AMT_CREDIT_LIMIT_ACTUAL", "numeric"),
    ],
}


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{base_dir.rstrip('/')}/{name}.{fmt}"


def load_table(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table stored as ``<base_dir>/<name>.parquet`` (or ``.csv``).

    CSV exports are read with :func:`creditlens.sources.csv_ingest.read_csv_typed`:
    missing-value tokens become NULL and types are decided in one pass.
    """
    if fmt == "csv":
        from creditlens.sources.csv_ingest import read_csv_typed
        return read_csv_typed(spark, table_path(base_dir, name, "csv"))
    return spark.read.parquet(table_path(base_dir, name))


def load_catalog(spark: SparkSession, base_dir: str, names: list[str] | None = None,
                 fmt: str = "parquet") -> tuple[dict[str, DataFrame], list[str]]:
    """Load the named tables that exist; warn once for each missing one.

    Returns the loaded tables by name and the list of missing names. Only a
    missing path is skipped; any other read error is raised.
    """
    from creditlens.sources import fs
    loaded: dict[str, DataFrame] = {}
    missing: list[str] = []
    for name in names or RAW_TABLES:
        if not fs.exists(spark, table_path(base_dir, name, fmt)):
            log.warning("raw table %s not found under %s; skipped", name, base_dir)
            missing.append(name)
            continue
        loaded[name] = load_table(spark, base_dir, name, fmt)
    return loaded, missing


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def text_columns(df: DataFrame, exclude: tuple[str, ...] = (KEY,)) -> list[str]:
    """String columns of a frame, in schema order."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = (KEY, LABEL)) -> list[str]:
    """Numeric (incl. boolean) columns of a frame, in schema order."""
    return [f.name for f in df.schema.fields
            if (is_numeric(f.dataType) or isinstance(f.dataType, T.BooleanType))
            and f.name not in exclude]


def required_columns_report(tables: dict[str, DataFrame],
                            required: dict[str, list[tuple[str, str]]] | None = None
                            ) -> list[tuple[str, str, bool, bool]]:
    """One (table, column, present, type_ok) tuple per required pair.

    Reads only schemas, so it launches no Spark job. A missing table makes
    each of its required columns absent.
    """
    rows = []
    for table, cols in (required or REQUIRED_COLUMNS).items():
        df = tables.get(table)
        fields = {f.name: f.dataType for f in df.schema.fields} if df is not None else {}
        for col, kind in cols:
            present = col in fields
            if not present:
                type_ok = False
            elif kind == "text":
                type_ok = isinstance(fields[col], T.StringType)
            else:
                type_ok = is_numeric(fields[col])
            rows.append((table, col, present, type_ok))
    return rows


class MissingColumnsError(ValueError):
    """Raised before a run when required tables or columns are missing."""


def require_columns(tables: dict[str, DataFrame],
                    required: dict[str, list[tuple[str, str]]] | None = None) -> None:
    """Fail naming every missing table and column (and bad type) at once."""
    gaps = []
    for table, col, present, type_ok in required_columns_report(tables, required):
        if not present:
            gaps.append(f"{table}.{col} missing")
        elif not type_ok:
            gaps.append(f"{table}.{col} has an unusable type")
    if gaps:
        raise MissingColumnsError("required columns check failed: " + "; ".join(gaps))
