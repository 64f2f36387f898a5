"""Taking documents out of a table by what an operator found."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchwise.session import stored


def without(documents: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose doc_id is not among the dropped ones; a row without a doc_id stays."""
    return documents.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(documents.columns)


def kept_once(documents: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents that the verdicts (doc_id, kept) keep, one row for each doc_id.

    Only rows whose doc_id is repeated are compared again, so the other texts
    are not shuffled for their sake.  A row without a doc_id stays.
    """
    counted = verdicts.where("doc_id is not null").groupBy("doc_id").agg(F.max("kept").alias("kept"), F.count("*").alias("rows"))
    touched = stored(counted.where("not kept or rows > 1"), "touched")
    repeated = documents.join(touched.where("kept"), "doc_id", "left_semi").select(documents.columns)
    return without(documents, touched).union(repeated.dropDuplicates(["doc_id"]))
