"""Findings: non-fatal data issues reported by a job, as rows of ``kind``, ``subject`` and ``detail``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from barloom.errors import InvalidDataError


def as_findings(
    df: DataFrame, kind: Column | str, subject: Column, detail: Column
) -> DataFrame:
    """Convert each row to a finding. A string ``kind`` is treated as a literal."""
    return df.select(
        lit(kind).alias("kind"), subject.alias("subject"), detail.alias("detail")
    )


def raise_on_findings(
    findings_df: DataFrame, error_cls: type[Exception] = InvalidDataError
) -> None:
    """Raise ``error_cls`` for the first finding in sort order, if any."""
    first_finding = findings_df.agg(F.min(struct("subject", "kind", "detail"))).first()[
        0
    ]
    if first_finding is not None:
        raise error_cls(
            f"{first_finding.kind}: {first_finding.subject}: {first_finding.detail}"
        )
