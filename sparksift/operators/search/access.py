"""Role-based access control at the row and field level."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparksift.operators.documents.fields import is_selected, keep_fields
from sparksift.operators.search.compound import dis_max
from sparksift.operators.search.query import QueryLike, filter_matches


@dataclass(frozen=True)
class Role:
    """Grants access to documents that match `rows` (all if None) and fields that match `grant` but not `deny`."""

    rows: QueryLike | None = None
    grant: Sequence[str] = ("*",)
    deny: Sequence[str] = ()


def apply_role_permissions(
    documents: DataFrame, roles: Sequence[Role], always: Sequence[str] = ()
) -> DataFrame:
    """Return the rows granted by any of the roles, restricted to the fields granted by any of them.

    Fields in `always`, such as the id, are included without a grant. If `roles` is empty, no rows are returned.
    """

    def is_granted(path: Sequence[str]) -> bool:
        return is_selected(path, always) or any(
            is_selected(path, role.grant, role.deny) for role in roles
        )

    row_filter = dis_max(
        [F.lit(True) if role.rows is None else role.rows for role in roles]
    )
    return keep_fields(filter_matches(documents, row_filter), is_granted)
