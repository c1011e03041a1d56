"""Order-insensitive comparison of query results."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = (
    "patient", "practice", "case_list", "registry", "hes_patient", "observation", "drug_issue",
    "medical_dictionary", "codelist", "ethnicity_code", "product_dictionary", "cleaning_rule",
)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def multiset(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def diff(expected, actual, digits: int = 6, show: int = 5) -> str:
    e, a = multiset(expected, digits), multiset(actual, digits)
    missing, extra = e - a, a - e
    if not missing and not extra:
        return ""
    return (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra\n"
        f"missing: {list(missing)[:show]}\nextra: {list(extra)[:show]}"
    )
