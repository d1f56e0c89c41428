"""String expressions that match the library system's comparison, length and formatting semantics."""

from carrel.functions import Sql, literal
from carrel.functions.filters import ALWAYS


def normalize_text(text: Sql) -> Sql:
    """Normalize text for comparison by lowercasing it and trimming trailing spaces."""
    return f"lower(rtrim({text}))"


def text_equals(text: Sql, value: str | None) -> Sql:
    """Test for equality, ignoring case and trailing spaces. A ``value`` of ``None`` disables the filter."""
    return (
        ALWAYS
        if value is None
        else f"{normalize_text(text)} = {normalize_text(literal(value))}"
    )


def text_length(text: Sql) -> Sql:
    """Return the number of characters, excluding trailing spaces."""
    return f"length(rtrim({text}))"


def has_text(text: Sql) -> Sql:
    """Test whether the value contains at least one non-space character."""
    return f"rtrim({text}) != ''"


def truncate_text(text: Sql, width: int) -> Sql:
    """Truncate the value to ``width`` characters to fit a printed field."""
    return f"substring({text}, 1, {literal(width)})"


def code_label(code: Sql, name: Sql, separator: str = "--") -> Sql:
    """Concatenate a code and its name, such as ``6--In transit``. Nulls become empty; the separator is kept."""
    return f"concat_ws('', string({code}), {literal(separator)}, {name})"


def agency_label(agency_code: Sql, home_library: Sql) -> Sql:
    """Concatenate a network patron's agency code and home library. Returns null if the agency code is null."""
    return f"concat({agency_code}, '-', coalesce({home_library}, '*Not Supplied*'))"


def format_currency(amount: Sql) -> Sql:
    """Format a decimal in US accounting style: ``$1,234.13``, or ``($1.00)`` when negative.

    Rounds to cents with HALF_UP first, because ``format_number`` alone would use HALF_EVEN.
    """
    rounded = f"round({amount}, 2)"
    formatted = f"concat('$', format_number(abs({rounded}), 2))"
    return f"if({rounded} < 0, concat('(', {formatted}, ')'), {formatted})"


def to_record_id(text: Sql) -> Sql:
    """Parse a user-supplied record id as a bigint. Returns null unless it is plain digits that fit in 64 bits."""
    digits_regex = literal(r"\A *[0-9]+ *\z")
    return f"if({text} RLIKE {digits_regex}, try_cast({text} AS bigint), NULL)"
