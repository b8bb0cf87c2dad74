"""Bind stored reports to the report record type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroflux.functions.validity import valid_report
from aeroflux.schemas import REPORT_FIELDS

REPORT_TYPES = {"planeId": "bigint", "x": "double", "y": "double", "z": "double",
                "timestamp": "bigint", "velocity": "double"}


def typed(df: DataFrame) -> DataFrame:
    """Cast the six report fields to their declared types, keeping other columns."""
    return df.withColumns({name: F.col(name).cast(kind) for name, kind in REPORT_TYPES.items()})


def valid_reports(reports: DataFrame) -> DataFrame:
    """Rows whose six fields are present and whose x, y, z and velocity are finite."""
    return typed(reports).filter(valid_report())


def split_conformed(reports: DataFrame, on_reject: str = "route") -> tuple[DataFrame, DataFrame | None]:
    """(valid rows, rejected rows).  With ``on_reject="fail"`` the first rejected row stops the query."""
    df = typed(reports)
    ok = valid_report()
    if on_reject == "fail":
        message = F.lit("report does not bind to the record type: a required field is null or not finite")
        return df.filter(F.when(ok, F.lit(True)).otherwise(F.raise_error(message))), None
    if on_reject != "route":
        raise ValueError(f"on_reject must be 'route' or 'fail', not {on_reject!r}")
    return df.filter(ok), df.filter(~ok)


def conform_reports(reports: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Valid reports, projected to their queue position and the six typed fields."""
    keys = ["kafka_partition", "kafka_offset"] if keys is None else keys
    return valid_reports(reports).select(*keys, *REPORT_FIELDS)
