"""Resolve branch ids and codes to labels using two small lookup tables."""

from dataclasses import KW_ONLY, dataclass

from pyspark.sql import DataFrame

from carrel.functions.filters import all_of, equal_to
from carrel.operators.shaping import alias_expressions
from carrel.sources.tables import Tables


@dataclass(frozen=True)
class Branch:
    """Look up the organization in column ``key`` and add its ``field`` as ``label``, if one is given."""

    key: str
    label: str | None = None
    _: KW_ONLY
    field: str = "name"
    required: bool = True
    known: str | None = None

    def entries(self, tables: Tables) -> tuple[DataFrame, list[str]]:
        """Return the lookup DataFrame and its join keys."""
        columns = {self.key: "organization_id"}
        if self.label:
            columns[self.label] = self.field
        return tables.for_lookup("organizations").selectExpr(
            *alias_expressions(columns)
        ), [self.key]


@dataclass(frozen=True)
class CodeLookup:
    """Look up the code in column ``key`` in a code list and add its ``field`` as ``label``.

    ``CodeLookup("collection")`` reads ``collection_id`` and adds ``collection``. Shelf and statistical codes
    are branch-specific, so ``scope`` names the branch column. With ``any_scope``, the branch is left out
    of the join keys and each row is repeated once per branch that defines the code.
    """

    code_list: str
    key: str | None = None
    label: str | None = None
    _: KW_ONLY
    field: str = "description"
    scope: str | None = None
    any_scope: bool = False
    required: bool = True
    known: str | None = None

    def entries(self, tables: Tables) -> tuple[DataFrame, list[str]]:
        """Return the lookup DataFrame and its join keys."""
        join_keys = {self.key or f"{self.code_list}_id": "code_id"}
        if self.scope and not self.any_scope:
            join_keys[self.scope] = "scope_id"
        codes_df = get_code_list_entries(
            tables.for_lookup("code_tables"),
            self.code_list,
            scoped=self.scope is not None,
        )
        return codes_df.selectExpr(
            *alias_expressions(join_keys | {self.label or self.code_list: self.field})
        ), list(join_keys)


BRANCH_NAME = Branch("branch_id", "branch_name")
STAFF_NAME = CodeLookup("staff_user", "user_id", "user_name")


def decode(tables: Tables, df: DataFrame, *lookups: Branch | CodeLookup) -> DataFrame:
    """Join each lookup to ``df`` in order.

    Rows with a null or unmatched id are dropped if the lookup is ``required``. A label may itself be null,
    so ``known`` can name an indicator column that is true where the id matched and null otherwise.
    """
    for lookup in lookups:
        lookup_df, join_keys = lookup.entries(tables)
        if lookup.known:
            lookup_df = lookup_df.selectExpr("*", f"TRUE AS {lookup.known}")
        df = df.join(lookup_df, join_keys, "inner" if lookup.required else "left")
    return df


def get_code_list_entries(
    code_tables_df: DataFrame, code_list: str, *, scoped: bool = False
) -> DataFrame:
    """Return a code list's global entries, or its scoped entries if ``scoped`` is set."""
    scope_condition = "scope_id IS NOT NULL" if scoped else "scope_id IS NULL"
    return code_tables_df.where(
        all_of(equal_to("code_table", code_list), scope_condition)
    )
