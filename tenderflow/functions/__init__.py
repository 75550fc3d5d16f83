"""Column-level functions: names, e-mail keys, dates and JSON records."""

from tenderflow.functions.dates import previous_day, utc_date, window_text
from tenderflow.functions.records import json_record, stringify, to_json_records
from tenderflow.functions.text import (
    email_key,
    first_name,
    has_at_sign,
    last_name,
    title_case,
)

__all__ = [
    "email_key",
    "first_name",
    "has_at_sign",
    "json_record",
    "last_name",
    "previous_day",
    "stringify",
    "title_case",
    "to_json_records",
    "utc_date",
    "window_text",
]
