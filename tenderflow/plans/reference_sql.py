"""Reference SQL for the daily plans, written for DuckDB over the same tables.

Each constant states, as plainly as SQL allows, what one job returns. The test
suite runs them on DuckDB and compares with the Spark plans, which are built
very differently (no fan-out for reductions, salted joins, map-side
pre-aggregation). Tables are views named after the tables.
"""

# Shared pieces. ``{day}`` is the posting day of the run.
_TITLE = (
    "array_to_string(list_transform("
    "regexp_extract_all({x}, '[\\p{{Lu}}\\p{{Ll}}\\p{{Lt}}]+|[^\\p{{Lu}}\\p{{Ll}}\\p{{Lt}}]+'), "
    "lambda r: upper(r[1]) || lower(r[2:])), '')"
)


def title_sql(x: str) -> str:
    return f"CASE WHEN {x} IS NULL THEN NULL ELSE {_TITLE.format(x=x)} END"


def _kept(day_filter: str) -> str:
    return f"""
kept AS (
  SELECT * FROM notices
  WHERE {day_filter} AND ptype IN ('r','p','o','k','s','u','a') AND active = 'Yes'
),
mentions AS (
  SELECT batch_day, ptype, solicitationNumber, notice_id AS m_notice_id, page_no AS m_page_no,
         page_pos AS m_page_pos, pos - 1 AS contact_pos,
         c.type AS role, c.email AS email, c.phone AS phone, c.title AS title, c.fullName AS fullName
  FROM (SELECT *, unnest(pointOfContact) AS c, generate_subscripts(pointOfContact, 1) AS pos FROM kept)
),
valid AS (
  SELECT *, {title_sql("string_split(fullName, ' ')[1]")} AS firstName,
            {title_sql("string_split(fullName, ' ')[-1]")} AS lastName
  FROM mentions WHERE contains(email, '@') AND role IN ('primary', 'secondary')
),
prim AS (SELECT * FROM valid WHERE role = 'primary'),
sec AS (SELECT * FROM valid WHERE role = 'secondary')"""


def _opportunity_rows(null_match: bool) -> str:
    eq = "IS NOT DISTINCT FROM" if null_match else "="
    return f"""
rows AS (
  SELECT n.*, list_position(['r','p','o','k','s','u','a'], n.ptype) AS type_rank,
         p.email AS primary_email, p.phone AS primary_phone, p.title AS primary_title,
         p.firstName AS primary_firstName, p.lastName AS primary_lastName,
         p.m_notice_id AS p_notice_id, p.m_page_no AS p_page_no, p.m_page_pos AS p_page_pos,
         p.contact_pos AS p_pos,
         s.email AS secondary_email, s.phone AS secondary_phone, s.title AS secondary_title,
         s.firstName AS secondary_firstName, s.lastName AS secondary_lastName,
         s.m_notice_id AS s_notice_id, s.m_page_no AS s_page_no, s.m_page_pos AS s_page_pos,
         s.contact_pos AS s_pos
  FROM kept n
  JOIN prim p ON p.batch_day = n.batch_day AND p.ptype = n.ptype
             AND p.solicitationNumber {eq} n.solicitationNumber
  LEFT JOIN sec s ON s.batch_day = n.batch_day AND s.ptype = n.ptype
             AND s.solicitationNumber {eq} n.solicitationNumber
)"""


_OPPORTUNITY_SELECT = """
SELECT title, solicitationNumber, department, subTier, office, postedDate, type, baseType,
       archiveType, archiveDate, naicsCode, classificationCode, active,
       officeAddress.zipcode AS officeAddressZipcode, officeAddress.city AS officeAddressCity,
       officeAddress.state AS officeAddressState,
       primary_email, primary_phone, primary_title, primary_firstName, primary_lastName,
       secondary_email, secondary_phone, secondary_title, secondary_firstName, secondary_lastName,
       uiLink
FROM rows"""

_DAY = "batch_day = DATE '2026-11-18'"

OPPORTUNITIES_SQL = "WITH" + _kept(_DAY) + "," + _opportunity_rows(False) + _OPPORTUNITY_SELECT

OPPORTUNITIES_NULL_KEYS_MATCH_SQL = (
    "WITH" + _kept(_DAY) + "," + _opportunity_rows(True) + _OPPORTUNITY_SELECT
)

_FIRST_ORDER = "type_rank, page_no, page_pos, notice_id, p_page_no, p_page_pos, p_notice_id, p_pos"


def _unique_contacts(null_match: bool) -> str:
    return (
        "WITH"
        + _kept(_DAY)
        + ","
        + _opportunity_rows(null_match)
        + f""",
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY primary_email ORDER BY {_FIRST_ORDER}) AS rn FROM rows
)
SELECT primary_email AS EmailAddress, primary_firstName AS FirstName, primary_lastName AS LastName,
       primary_phone AS BusinessPhone, primary_title AS Title,
       officeAddress.zipcode AS ZiporPostalCode, officeAddress.city AS City,
       officeAddress.state AS StateorProvince, department, subTier
FROM ranked WHERE rn = 1"""
    )


UNIQUE_CONTACTS_SQL = _unique_contacts(False)
UNIQUE_CONTACTS_NULL_KEYS_MATCH_SQL = _unique_contacts(True)

DEDUP_FIRST_SQL = (
    "WITH"
    + _kept(_DAY)
    + ","
    + _opportunity_rows(False)
    + f""",
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY primary_email
    ORDER BY {_FIRST_ORDER}, s_notice_id IS NOT NULL, s_page_no, s_page_pos, s_notice_id, s_pos) AS rn
  FROM rows
)
SELECT title, solicitationNumber, department, subTier, office, postedDate, type, baseType,
       archiveType, archiveDate, naicsCode, classificationCode, active,
       officeAddress.zipcode AS officeAddressZipcode, officeAddress.city AS officeAddressCity,
       officeAddress.state AS officeAddressState,
       primary_email, primary_phone, primary_title, primary_firstName, primary_lastName,
       secondary_email, secondary_phone, secondary_title, secondary_firstName, secondary_lastName,
       uiLink
FROM ranked WHERE rn = 1"""
)

JOIN_PRIMARY_SQL = (
    "WITH"
    + _kept(_DAY)
    + """
SELECT n.notice_id, p.m_notice_id AS primary_notice_id, p.contact_pos AS primary_contact_pos
FROM kept n JOIN prim p ON p.batch_day = n.batch_day AND p.ptype = n.ptype
                       AND p.solicitationNumber = n.solicitationNumber"""
)

JOIN_SECONDARY_SQL = (
    "WITH"
    + _kept(_DAY)
    + ","
    + _opportunity_rows(False)
    + """
SELECT notice_id, p_notice_id AS primary_notice_id, p_pos AS primary_contact_pos,
       s_notice_id AS secondary_notice_id, s_pos AS secondary_contact_pos
FROM rows"""
)

UNION_BATCHES_SQL = (
    "WITH"
    + _kept("TRUE")
    + ","
    + _opportunity_rows(False)
    + """
SELECT batch_day, ptype, CAST(type_rank AS INTEGER) AS type_rank, solicitationNumber,
       primary_email, secondary_email
FROM rows"""
)

LOAD_COUNTS_SQL = (
    "WITH"
    + _kept(_DAY)
    + ","
    + _opportunity_rows(False)
    + """
SELECT 'contacts' AS dataset, count(DISTINCT primary_email) AS rows_sent FROM rows
UNION ALL
SELECT 'opportunities', count(*) FROM rows"""
)


# --------------------------------------------------------------------------
# Operators on their own
# --------------------------------------------------------------------------

_MENTIONS_ALL = """
WITH m AS (
  SELECT notice_id, solicitationNumber, unnest(pointOfContact) AS c,
         generate_subscripts(pointOfContact, 1) - 1 AS contact_pos
  FROM notices
)"""

EXPLODE_CONTACTS_SQL = (
    _MENTIONS_ALL
    + """
SELECT notice_id, CAST(contact_pos AS INTEGER) AS contact_pos, solicitationNumber,
       c.type AS type, c.email AS email, c.phone AS phone, c.title AS title, c.fullName AS fullName
FROM m"""
)

FILTER_VALID_EMAIL_SQL = (
    _MENTIONS_ALL
    + """
SELECT notice_id, CAST(contact_pos AS INTEGER) AS contact_pos, c.email AS email
FROM m WHERE contains(c.email, '@')"""
)

SPLIT_BY_ROLE_SQL = (
    _MENTIONS_ALL
    + f"""
SELECT notice_id, CAST(contact_pos AS INTEGER) AS contact_pos, c.type AS role, solicitationNumber,
       c.email AS email, c.phone AS phone, c.title AS title,
       {title_sql("string_split(c.fullName, ' ')[1]")} AS firstName,
       {title_sql("string_split(c.fullName, ' ')[-1]")} AS lastName
FROM m WHERE contains(c.email, '@') AND c.type IN ('primary', 'secondary')"""
)

FIRST_NAME_SQL = (
    _MENTIONS_ALL
    + f"""
SELECT notice_id, CAST(contact_pos AS INTEGER) AS contact_pos, c.fullName AS fullName,
       {title_sql("string_split(c.fullName, ' ')[1]")} AS first_name
FROM m"""
)

LAST_NAME_SQL = (
    _MENTIONS_ALL
    + f"""
SELECT notice_id, CAST(contact_pos AS INTEGER) AS contact_pos, c.fullName AS fullName,
       {title_sql("string_split(c.fullName, ' ')[-1]")} AS last_name
FROM m"""
)

TITLE_CASE_SQL = (
    _MENTIONS_ALL
    + f"""
SELECT notice_id, CAST(contact_pos AS INTEGER) AS contact_pos, c.fullName AS fullName,
       {title_sql("c.fullName")} AS titled
FROM m"""
)

FLATTEN_STRUCT_SQL = """
SELECT notice_id, officeAddress.zipcode AS officeAddress_zipcode, officeAddress.city AS officeAddress_city,
       officeAddress.state AS officeAddress_state
FROM notices"""

_FLAT_17 = """title, solicitationNumber, department, subTier, office, postedDate, type, baseType,
       archiveType, archiveDate, naicsCode, classificationCode, active"""

STRINGIFY_SQL = f"""
SELECT CAST(notice_id AS VARCHAR) AS notice_id,
       {", ".join(f"coalesce({c}, 'nan') AS {c}" for c in
                  ("title", "solicitationNumber", "department", "subTier", "office", "postedDate", "type",
                   "baseType", "archiveType", "archiveDate", "naicsCode", "classificationCode", "active"))},
       coalesce(officeAddress.zipcode, 'nan') AS officeAddress_zipcode,
       coalesce(officeAddress.city, 'nan') AS officeAddress_city,
       coalesce(officeAddress.state, 'nan') AS officeAddress_state,
       coalesce(uiLink, 'nan') AS uiLink
FROM notices"""

FILTER_POSTED_WINDOW_SQL = """
SELECT notice_id, batch_day FROM notices
WHERE batch_day BETWEEN DATE '2026-11-10' AND DATE '2026-11-16'"""

FILTER_NOTICE_TYPE_SQL = """
SELECT notice_id, ptype FROM notices WHERE ptype IN ('r','p','o','k','s','u','a')"""

FILTER_ACTIVE_SQL = "SELECT notice_id FROM notices WHERE active = 'Yes'"

_KEPT_ALL = "SELECT * FROM notices WHERE ptype IN ('r','p','o','k','s','u','a') AND active = 'Yes'"

CAP_PER_BATCH_SQL = f"""
SELECT notice_id, batch_day, ptype, CAST(rank AS INTEGER) AS rank FROM (
  SELECT notice_id, batch_day, ptype,
         row_number() OVER (PARTITION BY batch_day, ptype ORDER BY page_no, page_pos, notice_id) AS rank
  FROM ({_KEPT_ALL})
) WHERE rank <= 1000"""

CAP_LOSS_REPORT_SQL = f"""
SELECT batch_day, ptype, count(*) AS n_notices, greatest(count(*) - 1000, 0) AS n_lost
FROM ({_KEPT_ALL}) GROUP BY batch_day, ptype"""

PREVIOUS_DAY_SQL = """
SELECT run_date, run_date - 1 AS window_day, strftime(run_date - 1, '%m/%d/%Y') AS window_text
FROM (SELECT DISTINCT CAST(timezone('UTC', landed_at) AS DATE) AS run_date FROM notices)"""

FIELD_CATALOG_SCAN_SQL = """
SELECT object_id, CAST(pos - 1 AS INTEGER) AS field_pos, f.id AS field_id, f.name AS name
FROM (SELECT object_id, unnest(fields) AS f, generate_subscripts(fields, 1) AS pos FROM field_catalog)"""

# --------------------------------------------------------------------------
# Specs, mappings, links
# --------------------------------------------------------------------------

_SPEC_FIELDS = """
sf AS (
  SELECT spec_id, entity, object_id, f.source AS source, f.target AS target
  FROM (SELECT spec_id, entity, object_id, unnest(fields) AS f FROM import_specs)
),
cf AS (
  SELECT object_id, f.id AS id, f.name AS name, pos
  FROM (SELECT object_id, unnest(fields) AS f, generate_subscripts(fields, 1) AS pos FROM field_catalog)
),
first_id AS (SELECT object_id, name, arg_min(id, pos) AS field_id FROM cf GROUP BY object_id, name)"""

RESOLVE_FIELD_IDS_SQL = (
    "WITH"
    + _SPEC_FIELDS
    + """
SELECT sf.spec_id, sf.source, sf.target, first_id.field_id
FROM sf LEFT JOIN first_id ON first_id.object_id = sf.object_id AND first_id.name = sf.target
WHERE sf.spec_id = 72"""
)

OPPORTUNITY_IMPORT_DEFINITION_SQL = (
    "WITH"
    + _SPEC_FIELDS
    + """,
ids AS (
  SELECT sf.spec_id, map_from_entries(list({'k': sf.source, 'v': first_id.field_id})) AS field_ids
  FROM sf JOIN first_id ON first_id.object_id = sf.object_id AND first_id.name = sf.target
  WHERE sf.spec_id = 72 GROUP BY sf.spec_id
)
SELECT s.spec_id, s.object_id, s.identifier, s.update_rule, s.link_source, s.link_target,
       s.link_case_sensitive, ids.field_ids
FROM import_specs s JOIN ids USING (spec_id)"""
)

CONTACT_IMPORT_DEFINITION_SQL = """
SELECT spec_id, identifier, update_multiple_matches,
       map_from_entries(list_transform(fields, lambda f: {'k': f.source, 'v': f.target})) AS field_map
FROM import_specs WHERE entity = 'contact'"""

CATALOG_MISSING_FIELDS_SQL = (
    "WITH"
    + _SPEC_FIELDS
    + r""",
missing AS (
  SELECT * FROM sf WHERE entity = 'custom_object'
    AND NOT EXISTS (SELECT 1 FROM cf WHERE cf.object_id = sf.object_id AND cf.name = sf.target)
)
SELECT m.spec_id, m.target,
       (SELECT min(cf.name) FROM cf WHERE cf.object_id = m.object_id
          AND lower(regexp_replace(cf.name, '^\s+|\s+$', '', 'g'))
            = lower(regexp_replace(m.target, '^\s+|\s+$', '', 'g'))) AS near_miss
FROM missing m"""
)

_LINK = """
keys AS (
  SELECT lower(EmailAddress) AS k, min(EmailAddress) AS linked_email
  FROM {contacts} WHERE EmailAddress IS NOT NULL GROUP BY 1
)"""

LINK_TO_CONTACTS_SQL = (
    "WITH"
    + _LINK.format(contacts="target_contacts")
    + """
SELECT o.solicitationNumber, o.primary_email, keys.linked_email
FROM target_opportunities o LEFT JOIN keys ON lower(o.primary_email) = keys.k"""
)

UNLINKED_OPPORTUNITIES_SQL = (
    "WITH"
    + _LINK.format(contacts="target_contacts")
    + """
SELECT o.solicitationNumber, o.primary_email
FROM target_opportunities o LEFT JOIN keys ON lower(o.primary_email) = keys.k
WHERE keys.linked_email IS NULL"""
)

TARGET_CONTACT_MULTI_MATCH_SQL = """
SELECT lower(EmailAddress) AS email_key, count(*) AS n_rows, count(DISTINCT EmailAddress) AS n_spellings
FROM target_contacts WHERE EmailAddress IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2"""


def _unique_contacts_ranked(day_filter: str, per_day: bool) -> str:
    """Unique contact rows with their kept row's feed order (``o_*`` columns)."""
    part = "batch_day, primary_email" if per_day else "primary_email"
    return (
        "WITH"
        + _kept(day_filter)
        + ","
        + _opportunity_rows(False)
        + f""",
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY {_FIRST_ORDER}) AS rn FROM rows
),
uc AS (
  SELECT batch_day, primary_email AS EmailAddress, primary_firstName AS FirstName,
         primary_lastName AS LastName, primary_phone AS BusinessPhone, primary_title AS Title,
         officeAddress.zipcode AS ZiporPostalCode, officeAddress.city AS City,
         officeAddress.state AS StateorProvince, department, subTier,
         [type_rank, page_no, page_pos, notice_id, p_page_no, p_page_pos, p_notice_id, p_pos] AS o
  FROM ranked WHERE rn = 1
)"""
    )


_CONTACT_COLS = (
    "EmailAddress, FirstName, LastName, BusinessPhone, Title, ZiporPostalCode, City, "
    "StateorProvince, department, subTier"
)

# Contact decisions for the batch ``uc`` against ``target_contacts``.
_CONTACT_DECISIONS = f""",
b AS (
  SELECT * FROM uc
  QUALIFY row_number() OVER (PARTITION BY lower(EmailAddress) ORDER BY batch_day DESC, o DESC) = 1
),
t AS (
  SELECT lower(EmailAddress) AS k, count(*) AS n, max(loaded_day) AS d
  FROM target_contacts WHERE EmailAddress IS NOT NULL GROUP BY 1
),
dec AS (
  SELECT b.*, b.batch_day AS loaded_day, coalesce(t.n, 0) AS n_target_rows,
         CASE WHEN coalesce(t.n, 0) >= 2 THEN 'reject'
              WHEN t.n IS NULL THEN 'insert'
              WHEN t.d > b.batch_day THEN 'keep_newer'
              ELSE 'update' END AS action
  FROM b LEFT JOIN t ON lower(b.EmailAddress) = t.k
),
new_contacts AS (
  SELECT {_CONTACT_COLS}, loaded_day FROM target_contacts
  WHERE EmailAddress IS NULL
     OR lower(EmailAddress) NOT IN (SELECT lower(EmailAddress) FROM dec WHERE action = 'update')
  UNION ALL
  SELECT {_CONTACT_COLS}, loaded_day FROM dec WHERE action IN ('update', 'insert')
)"""

_UC_DAY = _unique_contacts_ranked(_DAY, per_day=True) + _CONTACT_DECISIONS

UPSERT_CONTACTS_SQL = _UC_DAY + "\nSELECT * FROM new_contacts"

CONTACT_SNAPSHOT_DIFF_SQL = _UC_DAY + "\nSELECT EmailAddress, n_target_rows, action FROM dec"

CONTACT_UPSERT_REJECTS_SQL = (
    _UC_DAY + "\nSELECT EmailAddress, n_target_rows AS n_matches FROM dec WHERE action = 'reject'"
)

TO_JSON_RECORDS_KEYS_SQL = _UC_DAY + "\nSELECT EmailAddress FROM uc"

DEPARTMENT_CONTACT_COUNTS_SQL = (
    _unique_contacts_ranked(_DAY, per_day=True)
    + "\nSELECT department, subTier, count(*) AS n_contacts FROM uc GROUP BY department, subTier"
)

CONTACT_FIELD_MAPPING_SQL = (
    _unique_contacts_ranked(_DAY, per_day=True)
    + """
SELECT FirstName AS contact_first_name, LastName AS contact_last_name, EmailAddress AS contact_email,
       BusinessPhone AS contact_work_phone, Title AS contact_job_title,
       ZiporPostalCode AS contact_postal_code, City AS contact_city, StateorProvince AS contact_state,
       department AS contact_company, subTier AS contact_agency
FROM uc"""
)

STREAMING_UNIQUE_CONTACTS_SQL = (
    _unique_contacts_ranked("TRUE", per_day=True)
    + f"\nSELECT batch_day, {_CONTACT_COLS} FROM uc"
)

_STORED = (
    "title, solicitationNumber, department, subTier, office, postedDate, type, baseType, "
    "archiveType, archiveDate, naicsCode, classificationCode, active, officeAddressZipcode, "
    "officeAddressCity, officeAddressState, primary_email, primary_phone, primary_title, "
    "primary_firstName, primary_lastName, uiLink"
)


_OB_CTES = f""",
flat AS (
  SELECT *, officeAddress.zipcode AS officeAddressZipcode, officeAddress.city AS officeAddressCity,
         officeAddress.state AS officeAddressState FROM rows
),
ob AS (
  SELECT {_STORED}, batch_day, CAST(type_rank AS INTEGER) AS type_rank FROM flat
  QUALIFY row_number() OVER (
    PARTITION BY batch_day, solicitationNumber
    ORDER BY type_rank DESC, page_no DESC, page_pos DESC, notice_id DESC,
             p_page_no DESC, p_page_pos DESC, p_notice_id DESC, p_pos DESC) = 1
)"""


def _opportunity_batch(day_filter: str) -> str:
    """The last opportunity row per (batch_day, number) as ``ob``."""
    return "WITH" + _kept(day_filter) + "," + _opportunity_rows(False) + _OB_CTES


_OPPORTUNITY_DECISIONS = f""",
ob1 AS (
  SELECT * FROM ob QUALIFY row_number() OVER (PARTITION BY solicitationNumber ORDER BY batch_day DESC) = 1
),
odec AS (
  SELECT ob1.*, ob1.batch_day AS loaded_day,
         CASE WHEN t.solicitationNumber IS NULL THEN 'insert'
              WHEN t.loaded_day > ob1.batch_day THEN 'keep_newer'
              WHEN {" AND ".join(f"ob1.{c} IS NOT DISTINCT FROM t.{c}" for c in _STORED.split(", "))}
                THEN 'unchanged'
              ELSE 'update' END AS action
  FROM ob1 LEFT JOIN target_opportunities t USING (solicitationNumber)
),
new_opps AS (
  SELECT {_STORED}, loaded_day FROM target_opportunities
  WHERE solicitationNumber NOT IN (SELECT solicitationNumber FROM odec WHERE action <> 'keep_newer')
  UNION ALL
  SELECT {_STORED}, loaded_day FROM odec WHERE action <> 'keep_newer'
)"""

_OB_DAY = _opportunity_batch(_DAY) + _OPPORTUNITY_DECISIONS

UPSERT_OPPORTUNITIES_SQL = _OB_DAY + "\nSELECT * FROM new_opps"

OPPORTUNITY_SNAPSHOT_DIFF_SQL = _OB_DAY + "\nSELECT solicitationNumber, action FROM odec"

OPPORTUNITY_FIELD_MAPPING_SQL = (
    "WITH"
    + _kept(_DAY)
    + ","
    + _opportunity_rows(False)
    + """
SELECT title, solicitationNumber, department, subTier, office, postedDate, type, baseType,
       archiveType, archiveDate, naicsCode, classificationCode, active,
       officeAddress.zipcode AS officeAddress_zipcode, officeAddress.city AS officeAddress_city,
       officeAddress.state AS officeAddress_state,
       primary_email, primary_phone, primary_title, primary_firstName, primary_lastName, uiLink
FROM rows"""
)


def _sync(day_filter: str) -> str:
    """Both upserts over the days of ``day_filter``, as ``new_contacts`` and ``new_opps``."""
    contacts = _unique_contacts_ranked(day_filter, per_day=True) + _CONTACT_DECISIONS
    return contacts + _OB_CTES + _OPPORTUNITY_DECISIONS


DAILY_SYNC_SQL = (
    _sync(_DAY)
    + ","
    + _LINK.format(contacts="new_contacts")
    + """
SELECT o.solicitationNumber, o.primary_email, o.loaded_day, keys.linked_email
FROM new_opps o LEFT JOIN keys ON lower(o.primary_email) = keys.k"""
)

BACKFILL_SYNC_SQL = _sync("TRUE") + f"\nSELECT {_STORED}, loaded_day FROM new_opps"

INCREMENTAL_DAILY_LOAD_SQL = BACKFILL_SYNC_SQL


# --------------------------------------------------------------------------
# Reports
# --------------------------------------------------------------------------

NOTICE_QUALITY_REPORT_SQL = r"""
SELECT batch_day, ptype, count(*) AS n_notices,
  count(*) FILTER (WHERE solicitationNumber IS NULL) AS n_null_key,
  count(*) FILTER (WHERE regexp_full_match(solicitationNumber, '\s*')) AS n_blank_key,
  count(*) FILTER (WHERE active IS DISTINCT FROM 'Yes') AS n_inactive,
  count(*) FILTER (WHERE coalesce(len(pointOfContact), 0) = 0) AS n_no_contacts,
  count(*) FILTER (WHERE NOT coalesce(list_bool_or(list_transform(pointOfContact,
        lambda c: coalesce(c.type = 'primary' AND contains(c.email, '@'), false))), false))
    AS n_no_valid_primary,
  coalesce(sum(coalesce(len(pointOfContact), 0)), 0) AS n_mentions,
  coalesce(sum(coalesce(len(list_filter(pointOfContact,
        lambda c: NOT coalesce(contains(c.email, '@'), false))), 0)), 0) AS n_invalid_email
FROM notices GROUP BY batch_day, ptype"""

INVALID_CONTACT_MENTIONS_SQL = (
    _MENTIONS_ALL
    + """
SELECT * FROM (
  SELECT notice_id, CAST(contact_pos AS INTEGER) AS contact_pos,
         CASE WHEN c.email IS NULL OR c.email = '' THEN 'no_email'
              WHEN NOT contains(c.email, '@') THEN 'no_at'
              WHEN c.type IS NULL OR c.type NOT IN ('primary', 'secondary') THEN 'bad_role'
         END AS reason,
         c.email AS email, c.type AS type
  FROM m
) WHERE reason IS NOT NULL"""
)

_GROUP_COUNTS = f"""
g AS (
  SELECT batch_day, ptype, solicitationNumber, count(*) AS n_notices,
    sum(len(list_filter(coalesce(pointOfContact, []),
        lambda c: coalesce(c.type = 'primary' AND contains(c.email, '@'), false)))) AS n_primary,
    sum(len(list_filter(coalesce(pointOfContact, []),
        lambda c: coalesce(c.type = 'secondary' AND contains(c.email, '@'), false)))) AS n_secondary
  FROM ({_KEPT_ALL}) GROUP BY batch_day, ptype, solicitationNumber
)"""

BATCH_FANOUT_REPORT_SQL = (
    "WITH"
    + _GROUP_COUNTS
    + """
SELECT batch_day, ptype, solicitationNumber, n_notices, n_primary, n_secondary,
       n_notices * n_primary * greatest(n_secondary, 1) AS n_rows
FROM g WHERE solicitationNumber IS NOT NULL"""
)

DAILY_VOLUME_BY_TYPE_SQL = (
    "WITH"
    + _GROUP_COUNTS
    + """
SELECT batch_day, ptype, sum(n_notices) AS n_notices,
       sum(CASE WHEN solicitationNumber IS NULL THEN 0
                ELSE n_notices * n_primary * greatest(n_secondary, 1) END) AS n_opportunities
FROM g GROUP BY batch_day, ptype"""
)

REPEATED_NOTICE_REPORT_SQL = """
SELECT arg_min(notice_id, [page_no, page_pos, notice_id]) AS first_notice_id, batch_day, ptype,
       count(*) AS n_copies
FROM notices
GROUP BY batch_day, ptype, title, solicitationNumber, department, subTier, office, postedDate, type,
         baseType, archiveType, archiveDate, naicsCode, classificationCode, active, uiLink,
         officeAddress, pointOfContact, noticeId, description, resourceLinks
HAVING count(*) >= 2"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT batch_day, count(*) AS n_notices,
       count(*) FILTER (WHERE CAST(timezone('UTC', landed_at) AS DATE) > batch_day + 1) AS n_late,
       CAST(max(CAST(timezone('UTC', landed_at) AS DATE) - batch_day) AS INTEGER) AS max_delay_days
FROM notices GROUP BY batch_day"""

_PRIMARY_MENTIONS_ALL = f"""
WITH pm AS (
  SELECT batch_day, lower(c.email) AS email_key
  FROM (SELECT batch_day, unnest(pointOfContact) AS c FROM ({_KEPT_ALL}))
  WHERE c.type = 'primary' AND contains(c.email, '@')
)"""

CONTACT_FIRST_SEEN_SQL = (
    _PRIMARY_MENTIONS_ALL
    + """
SELECT email_key, min(batch_day) AS first_day, max(batch_day) AS last_day,
       count(DISTINCT batch_day) AS n_days, count(*) AS n_mentions
FROM pm GROUP BY email_key"""
)

SOLICITATION_LIFECYCLE_SQL = """
SELECT solicitationNumber, min(batch_day) AS first_day, max(batch_day) AS last_day,
       count(*) AS n_notices,
       list_filter(['r','p','o','k','s','u','a','g','i'], lambda p: list_contains(list(DISTINCT ptype), p))
         AS ptypes
FROM notices WHERE solicitationNumber IS NOT NULL GROUP BY solicitationNumber"""

# Exact values; the estimate must lie within 5% of them.
EXACT_DISTINCT_CONTACTS_DAILY_SQL = (
    _PRIMARY_MENTIONS_ALL
    + "\nSELECT batch_day, CAST(count(DISTINCT email_key) AS DOUBLE) AS exact_distinct FROM pm GROUP BY batch_day"
)

# Exact shares of every numbered kept notice key.
EXACT_FANOUT_KEY_SHARES_SQL = f"""
SELECT solicitationNumber, count(*) / sum(count(*)) OVER () AS share
FROM ({_KEPT_ALL}) WHERE solicitationNumber IS NOT NULL GROUP BY solicitationNumber"""

# --------------------------------------------------------------------------
# The feed
# --------------------------------------------------------------------------

NOTICE_FEED_SCAN_SQL = """
SELECT batch_day, ptype, page_no, page_id, fetched_at, status, body FROM feed_pages
WHERE ptype IN ('r','p','o','k','s','u','a')
QUALIFY row_number() OVER (PARTITION BY batch_day, ptype, page_no ORDER BY fetched_at DESC, page_id DESC) = 1"""

_VERDICT = """CASE WHEN status IS DISTINCT FROM 200 THEN 'error_status'
       WHEN body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'malformed'
       WHEN json_type(body, '$.opportunitiesData') IS DISTINCT FROM 'ARRAY' THEN 'no_data'
       WHEN json_array_length(body, '$.opportunitiesData') = 0 THEN 'empty'
       ELSE 'ok' END"""

FEED_PAGE_VALIDATION_SQL = f"""
WITH v AS (
  SELECT page_id, {_VERDICT} AS verdict,
         row_number() OVER (PARTITION BY batch_day, ptype, page_no ORDER BY fetched_at DESC, page_id DESC) = 1
           AS latest,
         body
  FROM feed_pages
)
SELECT page_id, verdict,
       CASE WHEN verdict IN ('ok', 'empty') THEN CAST(json_array_length(body, '$.opportunitiesData') AS INTEGER)
       END AS n_notices,
       latest, latest AND verdict NOT IN ('ok', 'empty') AS blocking
FROM v"""

REFETCH_CONFLICTS_SQL = f"""
WITH v AS (
  SELECT batch_day, ptype, page_no, status, body, {_VERDICT} AS verdict,
         row_number() OVER (PARTITION BY batch_day, ptype, page_no ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM feed_pages
)
SELECT batch_day, ptype, page_no,
       count(*) FILTER (WHERE status = 200) AS n_ok_fetches,
       count(DISTINCT body) FILTER (WHERE status = 200) AS n_distinct_bodies,
       bool_or(rn = 1 AND verdict IN ('ok', 'empty')) AS latest_usable
FROM v GROUP BY batch_day, ptype, page_no
HAVING count(*) FILTER (WHERE status = 200) >= 2"""

_FEED_NOTICE_TYPE = (
    '{"opportunitiesData": [{"title": "VARCHAR", "solicitationNumber": "VARCHAR", "department": "VARCHAR", '
    '"subTier": "VARCHAR", "office": "VARCHAR", "postedDate": "VARCHAR", "type": "VARCHAR", '
    '"baseType": "VARCHAR", "archiveType": "VARCHAR", "archiveDate": "VARCHAR", "naicsCode": "VARCHAR", '
    '"classificationCode": "VARCHAR", "active": "VARCHAR", "uiLink": "VARCHAR", '
    '"officeAddress": {"zipcode": "VARCHAR", "city": "VARCHAR", "state": "VARCHAR"}, '
    '"pointOfContact": [{"type": "VARCHAR", "email": "VARCHAR", "phone": "VARCHAR", "title": "VARCHAR", '
    '"fullName": "VARCHAR"}]}]}'
)


def _feed_notices(start: str, end: str) -> str:
    return f"""
used AS (
  SELECT * FROM feed_pages
  WHERE ptype IN ('r','p','o','k','s','u','a') AND batch_day BETWEEN DATE '{start}' AND DATE '{end}'
  QUALIFY row_number() OVER (PARTITION BY batch_day, ptype, page_no ORDER BY fetched_at DESC, page_id DESC) = 1
),
decoded AS (
  SELECT batch_day, ptype, page_no, json_transform(body, '{_FEED_NOTICE_TYPE}').opportunitiesData AS data
  FROM used
),
feed_notices AS (
  SELECT batch_day, ptype, page_no, CAST(pos - 1 AS INTEGER) AS page_pos, n.*
  FROM (SELECT batch_day, ptype, page_no, unnest(data) AS n, generate_subscripts(data, 1) AS pos FROM decoded)
)"""


RESPONSE_UNNEST_SQL = (
    "WITH"
    + _feed_notices("2026-11-11", "2026-11-20")
    + """
SELECT batch_day, ptype, page_no, page_pos, title, solicitationNumber, department, subTier, office,
       postedDate, type, baseType, archiveType, archiveDate, naicsCode, classificationCode, active,
       uiLink, officeAddress, pointOfContact
FROM feed_notices"""
)

# Walks each pull page by page.
PAGED_FEED_SCAN_SQL = f"""
WITH RECURSIVE judged AS (
  SELECT *, {_VERDICT} AS verdict,
         row_number() OVER (PARTITION BY pull_id, page_no ORDER BY replied_at, reply_id) AS attempt
  FROM feed_replies
),
answers AS (
  SELECT pull_id, page_no, body, json_array_length(body, '$.opportunitiesData') AS n
  FROM (
    SELECT * FROM judged WHERE status NOT IN (502, 503, 504) OR attempt = 6
    QUALIFY row_number() OVER (PARTITION BY pull_id, page_no ORDER BY attempt) = 1
  )
  WHERE verdict IN ('ok', 'empty')
),
walk AS (
  SELECT p.*, 0 AS page_no, a.n, a.body FROM feed_pulls p JOIN answers a ON a.pull_id = p.pull_id AND a.page_no = 0
  UNION ALL
  SELECT w.pull_id, w.batch_day, w.ptype, w.page_limit, w.started_at, a.page_no, a.n, a.body
  FROM walk w JOIN answers a ON a.pull_id = w.pull_id AND a.page_no = w.page_no + 1
  WHERE w.n >= w.page_limit
),
decoded AS (
  SELECT pull_id, batch_day, ptype, page_no, json_transform(body, '{_FEED_NOTICE_TYPE}').opportunitiesData AS data
  FROM walk WHERE pull_id IN (SELECT pull_id FROM walk WHERE n < page_limit)
)
SELECT pull_id, batch_day, ptype, page_no, CAST(pos - 1 AS INTEGER) AS page_pos, n.*
FROM (SELECT *, unnest(data) AS n, generate_subscripts(data, 1) AS pos FROM decoded)"""

CONFORM_SCHEMA_SQL = (
    "WITH"
    + _feed_notices("2026-11-11", "2026-11-20")
    + f"""
SELECT batch_day, ptype, page_no, page_pos, {_FLAT_17},
       officeAddress.zipcode AS officeAddress_zipcode, officeAddress.city AS officeAddress_city,
       officeAddress.state AS officeAddress_state, uiLink
FROM feed_notices"""
)

FEED_JSON_SYNC_SQL = (
    "WITH"
    + _feed_notices("2026-11-18", "2026-11-18")
    + ","
    + _kept(_DAY).replace("SELECT * FROM notices", "SELECT *, CAST(NULL AS BIGINT) AS notice_id FROM feed_notices")
    + ","
    + _opportunity_rows(False)
    + """
SELECT 'contacts' AS dataset, count(DISTINCT primary_email) AS rows_sent FROM rows
UNION ALL
SELECT 'opportunities', count(*) FROM rows"""
)

OPPORTUNITIES_BY_NUMBER_HISTORY_SQL = (
    _opportunity_batch("TRUE") + f"\nSELECT solicitationNumber, batch_day, type_rank, {_STORED.replace('solicitationNumber, ', '')} FROM ob"
)

FEED_GAP_REPORT_SQL = """
WITH fetched AS (SELECT DISTINCT batch_day, ptype, page_no FROM feed_pages),
batches AS (
  SELECT batch_day, ptype, count(*) AS n_pages_fetched, max(page_no) AS last_page
  FROM fetched GROUP BY batch_day, ptype
),
expected AS (
  SELECT b.batch_day, b.ptype, CAST(g.page_no AS INTEGER) AS page_no
  FROM batches b, LATERAL (SELECT unnest(range(0, b.last_page + 1)) AS page_no) g
),
missing AS (
  SELECT e.batch_day, e.ptype, count(*) AS n_missing, min(e.page_no) AS first_missing
  FROM expected e
  WHERE NOT EXISTS (SELECT 1 FROM fetched f WHERE f.batch_day = e.batch_day AND f.ptype = e.ptype
                    AND f.page_no = e.page_no)
  GROUP BY e.batch_day, e.ptype
)
SELECT b.batch_day, b.ptype, b.n_pages_fetched, CAST(b.last_page AS INTEGER) AS last_page,
       coalesce(m.n_missing, 0) AS n_missing, CAST(m.first_missing AS INTEGER) AS first_missing
FROM batches b LEFT JOIN missing m USING (batch_day, ptype)"""

CONTACT_SPELLING_CHANGES_SQL = (
    _unique_contacts_ranked("TRUE", per_day=True)
    + """,
per_day AS (
  SELECT lower(EmailAddress) AS email_key, batch_day, arg_max(EmailAddress, o) AS spelling
  FROM uc GROUP BY 1, 2
),
lagged AS (
  SELECT *, lag(spelling) OVER (PARTITION BY email_key ORDER BY batch_day) AS previous_spelling,
            lag(batch_day) OVER (PARTITION BY email_key ORDER BY batch_day) AS previous_day
  FROM per_day
)
SELECT email_key, batch_day, spelling, previous_spelling, previous_day
FROM lagged WHERE previous_spelling IS NOT NULL AND spelling <> previous_spelling"""
)
