"""Branch selection for reports."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

from carrel.codes import BRANCH_ORGANIZATION_CODE
from carrel.functions.filters import is_in, equal_to
from carrel.sources.tables import Tables

BranchList = Sequence[int] | str | None


def parse_branches(branches: BranchList) -> list[int] | None:
    """Parse branch ids from a list or comma-separated string. ``None``, or 0 alone, means all branches."""
    if branches is None:
        return None
    tokens = (
        branches.split(",")
        if isinstance(branches, str)
        else [str(branch) for branch in branches]
    )
    if not all(re.fullmatch(r" *[0-9]{1,18} *", token) for token in tokens):
        raise ValueError(f"{branches!r} is not a list of branch ids")
    branch_ids = [int(token) for token in tokens]
    return None if branch_ids == [0] else branch_ids


def select_branches(tables: Tables, branches: BranchList = None) -> DataFrame:
    """Return one row (branch_id, branch_name) per selected branch.

    Selecting all branches excludes the system and its districts. An explicit list matches any organization
    by id, and unknown ids are ignored.
    """
    branch_ids = parse_branches(branches)
    if branch_ids is None:
        condition = equal_to("organization_code_id", BRANCH_ORGANIZATION_CODE)
    else:
        condition = is_in("organization_id", branch_ids)
    organizations_df = tables.for_lookup("organizations").where(condition)
    return organizations_df.selectExpr(
        "organization_id AS branch_id", "name AS branch_name"
    )
