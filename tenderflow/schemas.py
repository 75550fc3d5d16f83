"""Schemas and fixed vocabularies of the notice feed and the load target.

Every payload field is a nullable string: the feed sends codes with leading
zeros and free text, and nothing downstream does arithmetic on them. Reading
with these schemas (never inferring) is what lets a day on which a field is
missing from every record still produce the full set of columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Notice types requested from the feed, in the order the daily run combines
# them; the position (1-based) is the type rank that decides "first" rows.
REQUESTED_PTYPES = ("r", "p", "o", "k", "s", "u", "a")
# Every type that may be landed, in reporting order (g and i are never requested).
ALL_PTYPES = ("r", "p", "o", "k", "s", "u", "a", "g", "i")

ROLE_PRIMARY = "primary"
ROLE_SECONDARY = "secondary"


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


ADDRESS = T.StructType(_strings("zipcode", "city", "state"))
CONTACT = T.StructType(_strings("type", "email", "phone", "title", "fullName"))

# The payload columns that a notice carries before its address and contacts.
NOTICE_TEXT_FIELDS = (
    "title",
    "solicitationNumber",
    "department",
    "subTier",
    "office",
    "postedDate",
    "type",
    "baseType",
    "archiveType",
    "archiveDate",
    "naicsCode",
    "classificationCode",
    "active",
)

# The nested notice as the feed sends it (the fields the target can take).
FEED_NOTICE = T.StructType(
    _strings(*NOTICE_TEXT_FIELDS)
    + _strings("uiLink")
    + [
        T.StructField("officeAddress", ADDRESS, True),
        T.StructField("pointOfContact", T.ArrayType(CONTACT, True), True),
    ]
)

# One feed response body; only the notice array is read from it.
FEED_RESPONSE = T.StructType(
    [T.StructField("opportunitiesData", T.ArrayType(FEED_NOTICE, True), True)]
)

# A landed notice: the landing envelope plus the payload as the feed sent it.
NOTICES = T.StructType(
    [
        T.StructField("notice_id", T.LongType(), True),
        T.StructField("batch_day", T.DateType(), True),
        T.StructField("ptype", T.StringType(), True),
        T.StructField("page_no", T.IntegerType(), True),
        T.StructField("page_pos", T.IntegerType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
    ]
    + _strings(*NOTICE_TEXT_FIELDS)
    + [T.StructField("officeAddress", ADDRESS, True)]
    + _strings("uiLink")
    + [T.StructField("pointOfContact", T.ArrayType(CONTACT, True), True)]
    + _strings("noticeId", "description")
    + [T.StructField("resourceLinks", T.ArrayType(T.StringType(), True), True)]
)

FEED_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType(), True),
        T.StructField("batch_day", T.DateType(), True),
        T.StructField("ptype", T.StringType(), True),
        T.StructField("page_no", T.IntegerType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

# One pull of a posting day and type from the paged feed, and the replies to it.
FEED_PULLS = T.StructType(
    [
        T.StructField("pull_id", T.LongType(), True),
        T.StructField("batch_day", T.DateType(), True),
        T.StructField("ptype", T.StringType(), True),
        T.StructField("page_limit", T.IntegerType(), True),
        T.StructField("started_at", T.TimestampType(), True),
    ]
)
FEED_REPLIES = T.StructType(
    [
        T.StructField("reply_id", T.LongType(), True),
        T.StructField("pull_id", T.LongType(), True),
        T.StructField("page_no", T.IntegerType(), True),
        T.StructField("replied_at", T.TimestampType(), True),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

FIELD_CATALOG = T.StructType(
    [
        T.StructField("object_id", T.LongType(), True),
        T.StructField("object_name", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField(
            "fields",
            T.ArrayType(T.StructType(_strings("id", "name")), True),
            True,
        ),
    ]
)

IMPORT_SPECS = T.StructType(
    [
        T.StructField("spec_id", T.LongType(), True),
        T.StructField("spec_name", T.StringType(), True),
        T.StructField("entity", T.StringType(), True),
        T.StructField("object_id", T.LongType(), True),
        T.StructField("identifier", T.StringType(), True),
        T.StructField("update_rule", T.StringType(), True),
        T.StructField("update_multiple_matches", T.BooleanType(), True),
        T.StructField("link_source", T.StringType(), True),
        T.StructField("link_target", T.StringType(), True),
        T.StructField("link_case_sensitive", T.BooleanType(), True),
        T.StructField(
            "fields",
            T.ArrayType(T.StructType(_strings("source", "target")), True),
            True,
        ),
    ]
)

# Flat notice columns of an opportunity, in upload order, address flattened.
ADDRESS_COLUMNS = ("officeAddressZipcode", "officeAddressCity", "officeAddressState")
NOTICE_COLUMNS = NOTICE_TEXT_FIELDS + ADDRESS_COLUMNS

CONTACT_FIELDS = ("email", "phone", "title", "firstName", "lastName")
PRIMARY_COLUMNS = tuple("primary_" + c for c in CONTACT_FIELDS)
SECONDARY_COLUMNS = tuple("secondary_" + c for c in CONTACT_FIELDS)

# The 27 columns of one opportunity row as it is uploaded.
OPPORTUNITY_COLUMNS = NOTICE_COLUMNS + PRIMARY_COLUMNS + SECONDARY_COLUMNS + ("uiLink",)
# The 22 columns the opportunity object stores (secondary contacts are not mapped).
OPPORTUNITY_STORED_COLUMNS = NOTICE_COLUMNS + PRIMARY_COLUMNS + ("uiLink",)

# Unique contact columns as uploaded, and where each comes from in an opportunity.
CONTACT_SOURCES = (
    ("EmailAddress", "primary_email"),
    ("FirstName", "primary_firstName"),
    ("LastName", "primary_lastName"),
    ("BusinessPhone", "primary_phone"),
    ("Title", "primary_title"),
    ("ZiporPostalCode", "officeAddressZipcode"),
    ("City", "officeAddressCity"),
    ("StateorProvince", "officeAddressState"),
    ("department", "department"),
    ("subTier", "subTier"),
)
CONTACT_COLUMNS = tuple(c for c, _ in CONTACT_SOURCES)

TARGET_CONTACTS = T.StructType(
    _strings(*CONTACT_COLUMNS) + [T.StructField("loaded_day", T.DateType(), True)]
)
TARGET_OPPORTUNITIES = T.StructType(
    _strings("solicitationNumber")
    + _strings(*[c for c in OPPORTUNITY_STORED_COLUMNS if c != "solicitationNumber"])
    + [T.StructField("loaded_day", T.DateType(), True)]
)
# Column order of the opportunity snapshot as returned to users.
TARGET_OPPORTUNITY_COLUMNS = OPPORTUNITY_STORED_COLUMNS + ("loaded_day",)
TARGET_CONTACT_COLUMNS = CONTACT_COLUMNS + ("loaded_day",)

TABLE_SCHEMAS = {
    "notices": NOTICES,
    "feed_pages": FEED_PAGES,
    "feed_pulls": FEED_PULLS,
    "feed_replies": FEED_REPLIES,
    "field_catalog": FIELD_CATALOG,
    "import_specs": IMPORT_SPECS,
    "target_contacts": TARGET_CONTACTS,
    "target_opportunities": TARGET_OPPORTUNITIES,
}
