"""Code values defined by the library system, identical at every site.

Consortium-specific values (branch ids, material types, collections) are report
parameters and do not belong here.
"""


class EventType:
    """Values of ``transaction_type_id``."""

    REGISTRATION_CHANGED = 2003
    ITEM_CREATED = 3007
    ITEM_DELETED = 3008
    CHECKOUT = 6001
    RETURN = 6002
    HOLD_PLACED = 6005
    HOLD_READY = 6006
    HOLD_UNCLAIMED = 6008
    HOLD_DENIED = 6009
    HOLD_PENDING = 6010
    HOLD_SHIPPED = 6012
    HOLD_CANCELLED = 6013
    ILL_REQUESTED = 6033
    ILL_ARRIVED = 6035
    ILL_RETURNED = 6036
    HOLD_TRANSFERRED = 6058
    LOG_IN = 7200
    LOG_OFF = 7201

    ALL_HOLD = (
        6005,
        6006,
        6007,
        6008,
        6009,
        6010,
        6011,
        6012,
        6013,
        6039,
        6051,
        6052,
        6053,
        6054,
        6058,
    )
    ALL_ILL = (ILL_REQUESTED, ILL_ARRIVED, ILL_RETURNED)


class Attribute:
    """Values of ``transaction_subtype_id``: what a detail row's number means."""

    MATERIAL_TYPE = 4
    PATRON = 6
    PATRON_CODE = 7
    ILL_PATRON_BRANCH = 13
    BIB = 36
    ITEM = 38
    TITLE_STRING = 49
    STATISTICAL_CODE = 60
    PATRON_BRANCH = 123
    ITEM_BRANCH = 125
    PICKUP_BRANCH = 130
    CHECKOUT_TYPE = 145
    ILL_PICKUP_BRANCH = 149
    ILL_REQUEST = 177
    DUE_TIME = 186
    HOLD = 233
    SHELF_LOCATION = 296
    VIA_WEB_CLIENT = 315

    # Attributes logged for checkouts, and the additional ones logged for holds and interlibrary loans.
    OF_CHECKOUTS = (
        MATERIAL_TYPE,
        PATRON,
        PATRON_CODE,
        ITEM,
        STATISTICAL_CODE,
        PATRON_BRANCH,
        ITEM_BRANCH,
        CHECKOUT_TYPE,
        DUE_TIME,
        SHELF_LOCATION,
    )
    OF_REQUESTS = (
        ILL_PATRON_BRANCH,
        BIB,
        TITLE_STRING,
        PICKUP_BRANCH,
        ILL_PICKUP_BRANCH,
        ILL_REQUEST,
        HOLD,
    )


class RecordStatus:
    """Values of ``record_status_id`` on bibs, items and patrons."""

    FINAL = 1
    PROVISIONAL = 2


class ItemStatus:
    """Values of ``item_status_id``."""

    ON_SHELF = 1
    OUT = 2
    OUT_ON_ILL = 3
    ON_HOLD = 4
    TRANSFERRED = 5
    IN_TRANSIT = 6

    CIRCULATING = (ON_SHELF, OUT, OUT_ON_ILL, ON_HOLD, IN_TRANSIT)
    GONE = (7, 10, 11)


class RequestStatus:
    """Values of a request's ``status_id``; holds and interlibrary loans are numbered separately."""

    ILL_ARRIVED = 10
    HOLD_OUT_TO_PATRON = 17


# Checkout types for the external lending network: delivery and in-person borrowing.
NETWORK_CHECKOUT_TYPES = (53, 55)

# Notification types for overdue notices.
OVERDUE_NOTICE_TYPES = (1, 12, 13)

# The organization_code_id of a branch, as opposed to the system or a district.
BRANCH_ORGANIZATION_CODE = 3

# The object_type_id of an item record set.
ITEM_RECORD_SET = 3

# MARC 21 tags: physical description (007), subject heading and genre heading.
PHYSICAL_DESCRIPTION_TAG = 7
SUBJECT_TAG = 650
GENRE_TAG = 655

# MARC 21 tag groups: control fields (006 and 007), descriptive fields (imprint, extent, subject) and
# identifying fields (ISBN, author, both forms of the imprint, extent).
CONTROL_FIELD_TAGS = (6, 7)
DESCRIPTIVE_TAGS = (264, 300, 650)
IDENTIFYING_TAGS = (20, 100, 260, 264, 300)
