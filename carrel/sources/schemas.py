"""Schema definitions for the consortium's tables.

A *bib* is the catalogue record of a title, an *item* one copy of it, a *patron* a borrower, a *hold* a
reservation and *ILL* interlibrary loan. Primary keys are noted above each table. All other columns are
nullable, and any foreign key may reference a deleted record.
"""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    # One row per logged event. Primary key: transaction_id. tran_client_date is the event time and
    # transaction_date is the ingestion time, which can be weeks later if a circulation desk was offline.
    "transaction_headers": """
        transaction_id bigint, transaction_type_id bigint, organization_id bigint, user_id bigint,
        workstation_id bigint, tran_client_date timestamp_ntz, transaction_date timestamp_ntz
    """,
    # One row per event attribute. No primary key. A bulk change can log any number of rows for one event.
    "transaction_details": """
        transaction_id bigint, transaction_subtype_id bigint, num_value bigint, date_value timestamp_ntz
    """,
    # String values referenced by event attributes. Primary key: transaction_string_id.
    "transaction_strings": "transaction_string_id bigint, transaction_string string",
    # Primary key: bib_id.
    "bibs": """
        bib_id bigint, record_status_id bigint, format_id bigint, creator_id bigint, modifier_id bigint,
        browse_title string, browse_author string, browse_call_no string, marc_bib_type string,
        marc_bib_encoding_level string, imported_file_name string, ill_flag boolean,
        modified_by_authority_job boolean, creation_date timestamp_ntz, modification_date timestamp_ntz,
        imported_date timestamp_ntz, isbns array<string>
    """,
    # One row per MARC tag. Primary key: tag_id. A control field has one subfield with a null code.
    "bib_tags": """
        tag_id bigint, bib_id bigint, tag_number int, subfields array<struct<subfield string, data string>>
    """,
    # Primary key: item_id. The item is on loan when loan_patron_id is not null.
    "item_records": """
        item_id bigint, bib_id bigint, assigned_branch_id bigint, collection_id bigint,
        material_type_id bigint, shelf_location_id bigint, item_status_id bigint, record_status_id bigint,
        statistical_code_id bigint, loan_period_code_id bigint, fine_code_id bigint, renewal_limit int,
        loaning_org_id bigint, in_transit_sent_branch_id bigint, barcode string, free_text_block string,
        ill_flag boolean, holdable boolean, holdable_by_pickup boolean, holdable_by_branch boolean,
        holdable_by_library boolean, loanable_outside_system boolean, item_status_date timestamp_ntz,
        last_circ_transaction_date timestamp_ntz, owning_branch_id bigint, call_number string,
        call_number_prefix string, classification_number string, cutter_number string,
        call_number_suffix string, volume_number string, name_of_piece string, price decimal(19,4),
        creation_date timestamp_ntz, loan_patron_id bigint, loan_renewals int, loan_due_date timestamp_ntz,
        system_block_ids array<bigint>, record_set_ids array<bigint>
    """,
    # Primary key: patron_id. organization_id is the home branch.
    "patrons": """
        patron_id bigint, organization_id bigint, patron_code_id bigint, record_status_id bigint,
        lifetime_circ_count int, barcode string, delivery_option_id bigint, patron_full_name string,
        patron_first_last_name string, email_address string, phone_voice1 string, phone_voice2 string,
        phone_voice3 string, registration_date timestamp_ntz, update_date timestamp_ntz,
        expiration_date timestamp_ntz, addr_check_date timestamp_ntz, account_branch_ids array<bigint>,
        password_resets array<struct<
            reset_request_guid string, entered_login string, expiration_date timestamp_ntz>>,
        record_set_ids array<bigint>
    """,
    # The patron notification queue. No primary key.
    "notices": """
        patron_id bigint, item_id bigint, notification_type_id bigint, reporting_org_id bigint,
        delivery_option_id bigint, creation_date timestamp_ntz
    """,
    # Primary key: request_id. request_kind is 'hold' or 'ill'.
    "requests": """
        request_id bigint, request_kind string, status_id bigint, item_id bigint, format_id bigint,
        staff_notes string, is_network boolean, is_local boolean, patron_agency_code string,
        patron_home_library string, hold_till_date timestamp_ntz
    """,
    # Record numbers, barcodes and bounced contacts that staff pasted in for lookup. No primary key.
    "key_lists": "key_kind string, key_text string",
    # The consortium, its districts and its branches, with their settings. Primary key: organization_id.
    "organizations": """
        organization_id bigint, organization_code_id bigint, name string, display_name string,
        abbreviation string,
        hold_routes array<struct<
            responder_branch_id bigint, route_sequence int, max_days int, primary_secondary_flag int>>,
        loan_limits array<struct<
            patron_code_id bigint, material_type_id bigint, max_items int, max_request_items int>>,
        funds array<struct<
            fund_id bigint, parent_fund_id bigint, fund_type_id bigint, name string,
            alternative_name string>>,
        item_templates array<struct<
            item_template_id bigint, name string, assigned_branch_id bigint, collection_id bigint,
            shelf_location_id bigint, material_type_id bigint, loan_period_code_id bigint,
            fine_code_id bigint, statistical_code_id bigint, renewal_limit int, name_of_piece string,
            call_number_prefix string, classification_number string, cutter_number string,
            call_number_suffix string, copy_number string, loanable_outside_system boolean,
            holdable boolean, holdable_by_branch boolean>>,
        record_sets array<struct<record_set_id bigint, object_type_id bigint, name string>>
    """,
    # All small lookup tables. Composite key: (code_table, scope_id, code_id). Global codes have a null scope_id.
    "code_tables": """
        code_table string, scope_id bigint, code_id bigint, description string, short_name string,
        note string
    """,
}

LOG_TABLES = ("transaction_headers", "transaction_details")

# Partition column (yyyyMM of tran_client_date) for log tables that are partitioned by month.
EVENT_MONTH_COLUMN = "event_month"

# Header columns denormalized onto the detail rows of the stored event log.
EVENT_HEADER_COLUMNS = (
    "transaction_type_id",
    "organization_id",
    "tran_client_date",
    EVENT_MONTH_COLUMN,
)


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong data type."""


def column_names(table_name: str) -> list[str]:
    """Return a table's declared column names, in order."""
    return list(column_types(SCHEMAS[table_name]))


def validate_schema(table_name: str, actual_schema: StructType) -> None:
    """Raise ``SchemaError`` if a declared column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for column, expected_type in column_types(SCHEMAS[table_name]).items():
        if column not in actual_types:
            errors.append(f"column {column} is missing")
        elif actual_types[column] != expected_type:
            errors.append(
                f"column {column} is {actual_types[column]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"table {table_name}: {'; '.join(errors)}")


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns of a DDL schema and cast them to its types, e.g. 0/1 to boolean or timestamp to date."""
    actual_columns = {column.lower() for column in df.columns}
    if missing := [
        column for column in column_types(schema) if column not in actual_columns
    ]:
        raise SchemaError(f"missing columns: {', '.join(missing)}")
    return df.selectExpr(
        *(
            f"CAST({column} AS {dtype}) AS {column}"
            for column, dtype in column_types(schema).items()
        )
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with a DDL schema. The optimizer prunes it from any plan that uses it."""
    columns = (
        f"CAST(NULL AS {dtype}) AS {column}"
        for column, dtype in column_types(schema).items()
    )
    return spark.range(0).selectExpr(*columns).limit(0)


@cache
def column_types(schema: str) -> Mapping[str, str]:
    """Parse a DDL schema into a mapping of column name to data type."""
    return {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
