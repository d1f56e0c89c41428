"""Reports on consortium configuration: code lists, templates, loan limits, funds and hold routes."""

from pyspark.sql import DataFrame

from carrel.functions.filters import all_of, is_in, equal_to
from carrel.functions.patterns import matches_pattern
from carrel.functions.text import code_label
from carrel.operators.graphs import shortest_paths
from carrel.operators.joins import skew_join
from carrel.operators.labels import Branch, CodeLookup, decode, get_code_list_entries
from carrel.operators.records import get_setting_entries
from carrel.operators.shaping import (
    alias_expressions,
    sort_with_tiebreaker,
    union_by_name,
)
from carrel.registry import report
from carrel.sources.tables import Tables

_GLOBAL_CODE_LISTS = ("item_status", "loan_period_code", "patron_code", "format")
_BRANCH_CODE_LISTS = (
    "shelf_location",
    "statistical_code",
    "patron_stat_class",
    "item_block",
)
_BRANCH_COLLECTIONS = "branch_collection"

# Maps each item template label to its code list and optional scope column.
_TEMPLATE_CODES = {
    "collection": ("collection", None),
    "shelf_location": ("shelf_location", "assigned_branch_id"),
    "material_type": ("material_type", None),
    "loan_period": ("loan_period_code", None),
    "fine_code": ("fine_code", None),
    "statistical_code": ("statistical_code", "assigned_branch_id"),
}


@report
def code_lists(
    tables: Tables, *, code_list: str | None = None, code: int | None = None
) -> DataFrame:
    """Return the global and per-branch code lists available to staff, optionally filtered by list or code."""
    supported_lists = (*_GLOBAL_CODE_LISTS, *_BRANCH_CODE_LISTS, _BRANCH_COLLECTIONS)
    if code_list is not None and code_list not in supported_lists:
        raise ValueError(
            f"the code list is one of {', '.join(supported_lists)}, not {code_list!r}"
        )
    text_cols = ["description", "short_name", "note"]
    entries = tables["code_tables"].where(
        all_of(equal_to("code_table", code_list), equal_to("code_id", code))
    )
    global_entries = entries.where(
        all_of(is_in("code_table", _GLOBAL_CODE_LISTS), "scope_id IS NULL")
    )

    collections = get_code_list_entries(
        tables.for_lookup("code_tables"), "collection"
    ).selectExpr("code_id", *text_cols)
    branch_collections = (
        get_code_list_entries(entries, _BRANCH_COLLECTIONS, scoped=True)
        .drop(*text_cols)
        .join(collections, "code_id")
    )
    branches = tables.for_lookup("organizations").selectExpr(
        "organization_id AS scope_id",
        "name AS branch_name",
        "display_name AS branch_display_name",
    )
    branch_entries = union_by_name(
        [entries.where(is_in("code_table", _BRANCH_CODE_LISTS)), branch_collections]
    ).join(branches, "scope_id")
    result = union_by_name([global_entries, branch_entries]).selectExpr(
        "code_table",
        "scope_id AS branch_id",
        "branch_name",
        "branch_display_name",
        "code_id",
        *text_cols,
    )
    return sort_with_tiebreaker(result, "code_table", "branch_id", "code_id")


@report
def report_subscriptions(
    tables: Tables, *, name_pattern: str | None = None, owner: int | None = None
) -> DataFrame:
    """Return report server users, optionally filtered by name or id, left-joined to the subscriptions they own."""
    users = get_code_list_entries(tables["code_tables"], "report_user")
    matched_users = users.where(
        all_of(matches_pattern("description", name_pattern), equal_to("code_id", owner))
    )
    subscriptions = get_code_list_entries(
        tables.for_lookup("code_tables"), "report_subscription", scoped=True
    ).selectExpr(
        "scope_id AS owner_id",
        "code_id AS subscription_id",
        "description AS subscription",
    )
    return matched_users.selectExpr(
        "code_id AS owner_id", "description AS user_name"
    ).join(subscriptions, "owner_id", "left")


@report
def item_template_settings(tables: Tables, *, owner: int | None = None) -> DataFrame:
    """Return item templates with codes formatted as ``id--name``; ``all_known`` is true if every lookup matched."""
    branch_lookup = Branch(
        "assigned_branch_id", "assigned_branch", required=False, known="branch_known"
    )
    code_lookups = [
        CodeLookup(
            code_list, label=label, scope=scope, required=False, known=f"{label}_known"
        )
        for label, (code_list, scope) in _TEMPLATE_CODES.items()
    ]
    label_exprs = {
        "owner_label": code_label("branch_id", "branch_name"),
        "branch_label": code_label("assigned_branch_id", "assigned_branch"),
        **{
            lookup.label: code_label(f"{lookup.code_list}_id", lookup.label)
            for lookup in code_lookups
        },
    }
    all_known = all_of(
        *(f"{lookup.known} IS TRUE" for lookup in (branch_lookup, *code_lookups))
    )
    return decode(
        tables,
        get_setting_entries(tables, "item_templates", owner),
        branch_lookup,
        *code_lookups,
    ).selectExpr(
        "item_template_id",
        "name AS template_name",
        *alias_expressions(label_exprs),
        f"{all_known} AS all_known",
        "renewal_limit",
        "name_of_piece",
        "call_number_prefix",
        "classification_number",
        "cutter_number",
        "call_number_suffix",
        "copy_number",
        "loanable_outside_system",
        "holdable",
        "holdable_by_branch",
    )


@report
def loan_limit_policies(
    tables: Tables, *, branch: int | None = None, patron_code: int | None = None
) -> DataFrame:
    """Return the loan and request limits per branch, patron code and material type."""
    limits = get_setting_entries(tables, "loan_limits", branch).where(
        equal_to("patron_code_id", patron_code)
    )
    result = decode(
        tables, limits, CodeLookup("patron_code"), CodeLookup("material_type")
    ).selectExpr(
        "branch_id",
        "branch_name",
        "patron_code_id",
        "patron_code",
        "material_type_id",
        "material_type",
        "max_items",
        "max_request_items",
    )
    return sort_with_tiebreaker(result, "branch_name", "patron_code", "material_type")


@report
def fund_list(tables: Tables, *, organization: int | None = None) -> DataFrame:
    """Return acquisition funds with their type and parent fund. The parent may belong to any organization."""
    parents = get_setting_entries(tables, "funds").selectExpr(
        "fund_id AS parent_fund_id", "name AS parent_name"
    )
    funds = get_setting_entries(tables, "funds", organization).join(
        parents, "parent_fund_id", "left"
    )
    return decode(
        tables, funds, CodeLookup("fund_type", required=False, known="type_known")
    ).selectExpr(
        "fund_id",
        "name AS fund_name",
        "alternative_name",
        f"{code_label('parent_fund_id', 'parent_name', ' - ')} AS parent_label",
        "branch_id AS organization_id",
        f"{code_label('if(type_known, fund_type_id, NULL)', 'fund_type', '-')} AS type_label",
    )


@report
def fund_ancestors(tables: Tables) -> DataFrame:
    """Return a closure table pairing each fund with itself and its ancestors, for rolling up spending to any level."""
    funds = get_setting_entries(tables, "funds").where("fund_id IS NOT NULL")
    self_paths = funds.selectExpr(
        "fund_id AS source", "fund_id AS target", "0 AS distance"
    )
    parent_edges = funds.selectExpr(
        "fund_id AS source", "parent_fund_id AS target"
    ).join(self_paths, "target", "left_semi")
    child_funds = parent_edges.selectExpr(
        "source AS target", "TRUE AS has_parent"
    ).distinct()
    paths = skew_join(
        union_by_name([self_paths.distinct(), shortest_paths(parent_edges)]),
        child_funds,
        "target",
        "left",
    )
    return paths.selectExpr(
        "source AS fund_id",
        "target AS ancestor_id",
        "distance",
        "has_parent IS NULL AS is_root",
    )


@report
def hold_routing(tables: Tables) -> DataFrame:
    """Return the sequence in which each branch routes hold requests to other branches."""
    return get_setting_entries(tables, "hold_routes").selectExpr(
        "branch_id AS requester_branch_id",
        "responder_branch_id",
        "route_sequence",
        "max_days",
        "primary_secondary_flag",
    )


@report
def hold_route_reach(tables: Tables) -> DataFrame:
    """Return branch pairs connected by hold routes, with the minimum hop count and whether reachability is mutual."""
    routes = decode(tables, hold_routing(tables), Branch("responder_branch_id"))
    paths = shortest_paths(
        routes.selectExpr(
            "requester_branch_id AS source", "responder_branch_id AS target"
        )
    )
    return paths.selectExpr(
        "source AS requester_branch_id",
        "target AS responder_branch_id",
        "distance AS hops",
        "count(*) OVER (PARTITION BY least(source, target), greatest(source, target)) = 2 AS mutual",
    )
