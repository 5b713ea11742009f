"""Manage the citations that record the provenance of stored rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shoalbook.operators.rows import union_all, update_where


def with_new_edition(
    citations: DataFrame, citation_id: int, text: str, url: str
) -> DataFrame:
    """Mark a citation as superseded and add its new edition. An unknown id is a no-op.

    The new edition inherits the old DOI, contact and status, and has no citation group.
    """
    is_old_edition = col("citation_id") == citation_id
    next_id = citations.select(F.max("citation_id") + 1).scalar()
    new_edition = (
        citations.filter(is_old_edition)
        .select("doi", "contact", "status")
        .withColumns({"citation_id": next_id, "text": lit(text), "url": lit(url)})
    )
    return union_all(
        [update_where(citations, is_old_edition, status="superseded"), new_edition]
    )


def filter_by_citation(
    df: DataFrame, citations: DataFrame, citation_id: int
) -> DataFrame:
    """Filter to rows that reference the citation or its group, allowing predicate pushdown."""
    matches_citation = col("citation_id") == citation_id
    group_id = (
        citations.filter(matches_citation).agg(F.max("citation_group_id")).first()[0]
    )
    return df.filter(matches_citation | (col("citation_group_id") == lit(group_id)))
