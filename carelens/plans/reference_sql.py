"""Reference SQL (DuckDB dialect) stating what the datasets return.

Each constant is a complete query over views named after the source tables,
with today's date as the reference date.  They are written in a different
shape from the Spark plans (windows where the plans aggregate, brute-force day
expansion where the plans use day events, recursive CTEs where the plans loop)
so that one misreading is not made twice.  ``tests/`` compares every plan with
its statement.
"""

from __future__ import annotations

from carelens import schemas

# -- shared building blocks ---------------------------------------------------

_RENTAL = """
rental_named AS (
  SELECT objectId FROM care_locations
  WHERE contains(lower(name), 'huur') OR contains(lower(name), 'prins willemhof')
),
rental AS (
  SELECT objectId AS locationId, name AS locatieNaam FROM care_locations
  WHERE objectId IN (SELECT objectId FROM rental_named)
     OR parentObjectId IN (SELECT objectId FROM rental_named)
)"""

_ROOMS = _RENTAL + """,
rooms AS (
  SELECT r.objectId AS kamerId, r.name AS kamerNaam, r.intramuralLocation, rt.description AS roomType,
         w.objectId AS afdelingId, w.name AS afdelingNaam,
         CASE WHEN s.objectId = 1 THEN CAST(464 AS BIGINT) ELSE s.objectId END AS locationId,
         CASE WHEN s.objectId = 1 THEN (SELECT name FROM care_locations WHERE objectId = 464) ELSE s.name END AS locatieNaam
  FROM care_locations r
  JOIN care_locations w ON w.objectId = r.parentObjectId
  JOIN care_locations s ON s.objectId = w.parentObjectId
  LEFT JOIN (SELECT DISTINCT objectId, description FROM code_lists WHERE codeSet = 'room_type') rt
         ON rt.objectId = r.roomTypeObjectId
  WHERE r.type = 1 AND r.objectId NOT IN (SELECT locationId FROM rental)
),
wards AS (
  SELECT DISTINCT afdelingId, afdelingNaam, locationId, locatieNaam FROM rooms
  WHERE afdelingId NOT IN (SELECT locationId FROM rental)
)"""

_IN_CARE = """
in_care AS (
  SELECT clientObjectId, createdAt, dateBegin AS startCareDate, dateEnd AS endCareDate
  FROM care_allocations WHERE dateEnd IS NULL OR dateEnd > CURRENT_DATE
),
main AS (
  SELECT clientObjectId, locationObjectId, beginDate AS startLocationDate, endDate AS endLocationDate
  FROM location_assignments
  WHERE lower(locationType) = 'main' AND (endDate IS NULL OR endDate > CURRENT_DATE)
)"""


def _cohort(name: str, loc_sql: str, out: str) -> str:
    return f"""
{name} AS (
  SELECT DISTINCT m.clientObjectId, c.startCareDate, c.endCareDate, m.locationObjectId, l.nm AS {out},
         m.startLocationDate, m.endLocationDate
  FROM main m
  JOIN ({loc_sql}) l ON m.locationObjectId = l.id
  JOIN in_care c ON c.clientObjectId IS NOT DISTINCT FROM m.clientObjectId
)"""


_RESIDENTIAL = _ROOMS + "," + _IN_CARE + "," + _cohort(
    "residential", "SELECT DISTINCT afdelingId AS id, afdelingNaam AS nm FROM rooms", "afdelingNaam"
)
_HOME_CARE_LOCS = "SELECT objectId AS id, name AS nm FROM care_locations WHERE objectId IN (98, 270, 271, 272, 273)"
_PG_WARDS = (
    "SELECT objectId AS id, name AS nm FROM care_locations WHERE objectId IN "
    "(48, 71, 111, 125, 138, 163, 186, 213, 230, 236, 237, 238, 239, 490, 507, 524, 533)"
)

_EMPLOYEES = """
emp AS (
  SELECT objectId AS employeeObjectId, emailAddress AS employeeEmail FROM staff_members
  WHERE dateOfBirth IS NOT NULL AND (emailAddress IS NULL OR emailAddress <> '')
)"""

_RESPONSIBLE = _EMPLOYEES + """,
rel AS (
  SELECT *, max(CASE WHEN validTo IS NULL OR validTo > CURRENT_DATE THEN createdAt END)
              OVER (PARTITION BY clientObjectId) AS newest
  FROM employee_relations WHERE clientObjectId IS NOT NULL
),
responsible AS (
  SELECT r.clientObjectId, r.employeeObjectId, r.relationName, r.validFrom AS startRelationDate,
         r.validTo AS endRelationDate, e.employeeEmail
  FROM rel r LEFT JOIN emp e ON e.employeeObjectId = r.employeeObjectId
  WHERE r.createdAt = r.newest
),
responsible_strict AS (
  SELECT * FROM responsible WHERE endRelationDate IS NULL OR endRelationDate > CURRENT_DATE
)"""

_INDICATIONS = """
finance AS (
  SELECT DISTINCT objectId, description FROM code_lists WHERE codeSet = 'finance_type'
),
labelled AS (
  SELECT o.clientObjectId,
         CASE WHEN contains(f.description, 'AWBZ extramuraal') THEN 'WLZ'
              WHEN contains(f.description, 'Wet maatschappelijke ondersteuning') THEN 'WMO'
              WHEN contains(f.description, 'Zorgverzekeringswet') THEN 'ZVW'
              WHEN contains(f.description, 'Paramedische Eerstelijnszorg') THEN 'PEZ'
              ELSE f.description END AS indication,
         o.beginDate AS startIndicationDate, o.endDate AS endIndicationDate
  FROM care_orders o JOIN finance f ON o.financeTypeObjectId = f.objectId
  WHERE f.description IS NULL
     OR f.description NOT IN ('Indicatievrije WLZ', 'Interne doorbelasting', 'Niet declarabel', 'Onderaannemerschap')
),
indications AS (
  SELECT * FROM labelled WHERE endIndicationDate IS NULL OR endIndicationDate > CURRENT_DATE
)"""


def _newest_doc(name: str, tag: int) -> str:
    return f"""
{name} AS (
  SELECT clientObjectId, employeeObjectId, filename, status, updatedAt FROM (
    SELECT *, row_number() OVER (PARTITION BY clientObjectId ORDER BY updatedAt DESC, objectId DESC) AS rn
    FROM client_files WHERE list_contains(tagIds, {tag}) AND updatedAt IS NOT NULL
  ) WHERE rn = 1
)"""


_AGREEMENTS = _newest_doc("newest_agreement", 14) + """,
agreements AS (SELECT *, contains(filename, 'getekend') AS Getekend FROM newest_agreement)"""

_MODULES = """
modules AS (
  SELECT clientObjectId, max(updatedAt) AS updatedAt, true AS Rekenmodule FROM client_files
  WHERE status IS NOT NULL AND status <> 3
    AND (contains(lower(filename), 'rekenmodule') OR contains(lower(description), 'rekenmodule'))
  GROUP BY clientObjectId
)"""

_DISCUSSION = """CASE signatureMetadata.discussionType
           WHEN 0 THEN 'Is besproken en akkoord' WHEN 1 THEN 'wordt later besproken'
           WHEN 2 THEN 'wordt niet besproken' WHEN 3 THEN 'niet akkoord'
           ELSE CAST(signatureMetadata.discussionType AS VARCHAR) END"""

_ACTIVE_PLANS = f"""
active AS (
  SELECT p.clientObjectId, p.objectId AS careplanId, p.employeeObjectId AS careplanEmployee,
         p.beginDate AS startCareplanDate, p.endDate AS endCareplanDate,
         {_DISCUSSION} AS discussionType,
         p.signatureMetadata.signatureRequired AS signatureRequiredActive, u.sig AS signedActive
  FROM careplans p LEFT JOIN LATERAL (SELECT unnest(p.signatureIds) AS sig) u ON true
  WHERE p.status = 1 AND p.endDate >= CURRENT_DATE
)"""

_LEGAL = """
legal_types AS (
  SELECT DISTINCT objectId, description, categoryObjectId FROM code_lists
  WHERE codeSet = 'relation_type' AND contains(lower(description), 'wettelijke')
),
categories AS (SELECT DISTINCT objectId, description FROM code_lists WHERE codeSet = 'relation_category'),
legal_persons AS (
  SELECT p.*, t.description AS relatieType, c.description AS relatieCategorie
  FROM contact_persons p
  JOIN legal_types t ON t.objectId = p.clientContactRelationTypeId
  LEFT JOIN categories c ON c.objectId = t.categoryObjectId
),
legal AS (
  SELECT p.clientObjectId, p.relatieType, p.relatieCategorie, p.firstName AS fistNameWV,
         p.birthNamePrefix AS prefixWV, p.birthName AS birthnameWV, p.updatedAt,
         u.a.telephoneNumber AS telephoneNumber, u.a.telephoneNumber2 AS telephoneNumber2, u.a.email AS email
  FROM legal_persons p LEFT JOIN LATERAL (SELECT unnest(p.addresses) AS a) u ON true
)"""

_ANCESTRY = """
walk(locationId, ancestorId, depth, chain) AS (
  SELECT c.objectId, p.objectId, 1, [c.objectId, p.objectId]
  FROM care_locations c JOIN care_locations p ON p.objectId = c.parentObjectId AND p.objectId <> c.objectId
  UNION ALL
  SELECT w.locationId, p.objectId, w.depth + 1, list_append(w.chain, p.objectId)
  FROM walk w
  JOIN care_locations a ON a.objectId = w.ancestorId
  JOIN care_locations p ON p.objectId = a.parentObjectId
  WHERE NOT list_contains(w.chain, p.objectId)
)"""


def _with(*blocks: str) -> str:
    return "WITH " + ",".join(blocks)


# -- locations ------------------------------------------------------------------

RENTAL_LOCATIONS = _with(_RENTAL) + "\nSELECT * FROM rental"
RESIDENTIAL_ROOMS = _with(_ROOMS) + "\nSELECT * FROM rooms"
RESIDENTIAL_WARDS = _with(_ROOMS) + "\nSELECT * FROM wards"
RESIDENTIAL_SITES = _with(_ROOMS) + """
SELECT DISTINCT locationId, locatieNaam FROM wards WHERE locationId NOT IN (SELECT locationId FROM rental)"""
HOME_CARE_LOCATIONS = f"SELECT id AS locationId, nm AS locatieNaam FROM ({_HOME_CARE_LOCS})"
PSYCHOGERIATRIC_WARDS = f"SELECT id AS afdelingId, nm AS afdelingNaam FROM ({_PG_WARDS})"
EMPLOYEES = _with(_EMPLOYEES) + "\nSELECT * FROM emp"
LOCATIONS_BY_NAME = "SELECT objectId AS locationId, name AS locatieNaam, type FROM care_locations WHERE name ILIKE '%Huur%'"

LOCATION_ANCESTRY = "WITH RECURSIVE " + _ANCESTRY + """,
last_step AS (SELECT locationId, arg_max(ancestorId, depth) AS lastAncestor FROM walk GROUP BY locationId)
SELECT w.locationId, w.ancestorId, CAST(w.depth AS INTEGER) AS depth, a.type AS ancestorType,
       (e.parentObjectId IS NULL) AS rootReached
FROM walk w
JOIN care_locations a ON a.objectId = w.ancestorId
JOIN last_step l ON l.locationId = w.locationId
JOIN care_locations e ON e.objectId = l.lastAncestor"""

LOCATION_SUBTREE_CENSUS = "WITH RECURSIVE " + _ANCESTRY + """,
open_main AS (
  SELECT DISTINCT clientObjectId, locationObjectId FROM location_assignments
  WHERE lower(locationType) = 'main' AND (endDate IS NULL OR endDate > CURRENT_DATE)
    AND clientObjectId IS NOT NULL AND locationObjectId IN (SELECT objectId FROM care_locations)
),
counted AS (
  SELECT clientObjectId, locationObjectId AS node FROM open_main
  UNION
  SELECT m.clientObjectId, w.ancestorId FROM open_main m JOIN walk w ON w.locationId = m.locationObjectId
)
SELECT l.objectId AS locationId,
       (SELECT count(DISTINCT clientObjectId) FROM counted c WHERE c.node = l.objectId) AS clients,
       (SELECT count(DISTINCT clientObjectId) FROM open_main m WHERE m.locationObjectId = l.objectId) AS directClients
FROM care_locations l"""

LOCATION_HIERARCHY_ISSUES = """
WITH l AS (
  SELECT c.*, p.objectId AS pid, p.type AS ptype,
         EXISTS (SELECT 1 FROM care_locations r WHERE r.parentObjectId = c.objectId AND r.type = 1) AS hasRoom
  FROM care_locations c LEFT JOIN care_locations p ON p.objectId = c.parentObjectId
)
SELECT objectId AS locationId, 'missing_parent' AS issue, type, parentObjectId FROM l WHERE parentObjectId IS NOT NULL AND pid IS NULL
UNION ALL SELECT objectId, 'no_parent', type, parentObjectId FROM l WHERE parentObjectId IS NULL AND type <> 4
UNION ALL SELECT objectId, 'room_under_non_ward', type, parentObjectId FROM l WHERE type = 1 AND pid IS NOT NULL AND ptype <> 2
UNION ALL SELECT objectId, 'ward_under_non_site', type, parentObjectId FROM l WHERE type = 2 AND pid IS NOT NULL AND ptype <> 3
UNION ALL SELECT objectId, 'ward_without_rooms', type, parentObjectId FROM l WHERE type = 2 AND intramuralLocation AND NOT hasRoom
UNION ALL SELECT objectId, 'unnamed', type, parentObjectId FROM l WHERE name IS NULL OR trim(name) = ''"""

# -- cohorts ----------------------------------------------------------------------

ALL_CLIENTS = "SELECT objectId AS clientObjectId FROM care_recipients"
CLIENTS_IN_CARE = _with(_IN_CARE) + "\nSELECT * FROM in_care"
MAIN_ASSIGNMENTS = _with(_IN_CARE) + "\nSELECT * FROM main"
CLIENTS_AT_LOCATIONS = _with(
    _IN_CARE, _cohort("at_locations", "SELECT objectId AS id, name AS nm FROM care_locations", "locationName")
) + "\nSELECT * FROM at_locations"
RESIDENTIAL_CLIENTS = _with(_RESIDENTIAL) + "\nSELECT * FROM residential"
HOME_CARE_CLIENTS = _with(_IN_CARE, _cohort("home_care", _HOME_CARE_LOCS, "locatieNaam")) + "\nSELECT * FROM home_care"
PSYCHOGERIATRIC_CLIENTS = _with(_IN_CARE, _cohort("pg", _PG_WARDS, "afdelingNaam")) + "\nSELECT * FROM pg"


def _census(cohort_sql: str, cohort: str, name: str) -> str:
    return cohort_sql + f"""
SELECT {name}, count(DISTINCT clientObjectId) AS clients FROM {cohort}
WHERE {name} IS NOT NULL GROUP BY {name} ORDER BY {name}"""


CLIENTS_PER_WARD = _census(_with(_RESIDENTIAL), "residential", "afdelingNaam")
CLIENTS_PER_HOME_CARE_LOCATION = _census(
    _with(_IN_CARE, _cohort("home_care", _HOME_CARE_LOCS, "locatieNaam")), "home_care", "locatieNaam"
)
CLIENTS_PER_PSYCHOGERIATRIC_WARD = _census(_with(_IN_CARE, _cohort("pg", _PG_WARDS, "afdelingNaam")), "pg", "afdelingNaam")

_TOTAL = "count(DISTINCT clientObjectId) + CASE WHEN bool_or(clientObjectId IS NULL) THEN 1 ELSE 0 END"
COHORT_TOTALS = _with(
    _RESIDENTIAL,
    _cohort("home_care", _HOME_CARE_LOCS, "locatieNaam"),
    _cohort("pg", _PG_WARDS, "afdelingNaam"),
) + f"""
SELECT 'all_clients' AS cohort, CAST(count(DISTINCT objectId) AS BIGINT) AS total_clients FROM care_recipients
UNION ALL SELECT 'clients_in_care', {_TOTAL} FROM in_care
UNION ALL SELECT 'residential_clients', {_TOTAL} FROM residential
UNION ALL SELECT 'home_care_clients', {_TOTAL} FROM home_care
UNION ALL SELECT 'psychogeriatric_clients', {_TOTAL} FROM pg"""

WARD_OCCUPANCY = _with(_RESIDENTIAL) + """
SELECT w.afdelingId, w.afdelingNaam,
       (SELECT count(*) FROM rooms r WHERE r.afdelingId = w.afdelingId) AS rooms,
       (SELECT count(DISTINCT clientObjectId) FROM residential c WHERE c.locationObjectId = w.afdelingId) AS clients,
       CAST((SELECT count(DISTINCT clientObjectId) FROM residential c WHERE c.locationObjectId = w.afdelingId) AS DOUBLE)
         / (SELECT count(*) FROM rooms r WHERE r.afdelingId = w.afdelingId) AS clientsPerRoom
FROM wards w"""

MONTHLY_WARD_CENSUS = _with(_ROOMS) + """,
months AS (
  SELECT CAST(last_day(m) AS DATE) AS "asOf"
  FROM generate_series(date_trunc('month', CURRENT_DATE) - INTERVAL 23 MONTH, date_trunc('month', CURRENT_DATE),
                       INTERVAL 1 MONTH) g(m)
),
ward_names AS (SELECT DISTINCT afdelingId, afdelingNaam FROM rooms),
pairs AS (
  SELECT d."asOf", w.afdelingNaam, m.clientObjectId
  FROM months d
  JOIN location_assignments m ON lower(m.locationType) = 'main' AND (m.endDate IS NULL OR m.endDate > d."asOf")
  JOIN ward_names w ON w.afdelingId = m.locationObjectId
  WHERE EXISTS (SELECT 1 FROM care_allocations a
                WHERE a.clientObjectId IS NOT DISTINCT FROM m.clientObjectId
                  AND (a.dateEnd IS NULL OR a.dateEnd > d."asOf"))
)
SELECT "asOf", afdelingNaam, count(DISTINCT clientObjectId) AS clients FROM pairs
WHERE afdelingNaam IS NOT NULL GROUP BY "asOf", afdelingNaam ORDER BY "asOf", afdelingNaam"""

# -- funding --------------------------------------------------------------------

INDICATIONS = _with(_INDICATIONS) + "\nSELECT * FROM indications"
INDICATION_HISTORY = _with(_INDICATIONS) + """
SELECT *, (endIndicationDate IS NULL OR endIndicationDate > CURRENT_DATE) AS isCurrent FROM labelled"""
INDICATIONS_PER_CLIENT = _with(_INDICATIONS) + """
SELECT clientObjectId, string_agg(DISTINCT indication, ', ' ORDER BY indication) AS indication
FROM indications WHERE clientObjectId IS NOT NULL GROUP BY clientObjectId"""

FUNDING_MIX_PER_WARD = _with(_RESIDENTIAL, _INDICATIONS) + """,
pairs AS (
  SELECT DISTINCT afdelingNaam, clientObjectId FROM residential
  WHERE afdelingNaam IS NOT NULL AND clientObjectId IS NOT NULL
)
SELECT p.afdelingNaam, CASE WHEN i.clientObjectId IS NULL THEN 'none' ELSE i.indication END AS indication,
       count(DISTINCT p.clientObjectId) AS clients
FROM pairs p LEFT JOIN (SELECT DISTINCT clientObjectId, indication FROM indications) i
       ON i.clientObjectId = p.clientObjectId
GROUP BY 1, 2"""

# -- responsibility and representation ----------------------------------------

RESPONSIBLE_EMPLOYEES = _with(_RESPONSIBLE) + "\nSELECT * FROM responsible"
STAFF_CASELOAD = _with(_RESPONSIBLE) + """
SELECT employeeObjectId, count(DISTINCT clientObjectId) AS clients, count(*) AS relations,
       bool_or(employeeEmail IS NOT NULL) AS hasEmail
FROM responsible_strict WHERE employeeObjectId IS NOT NULL GROUP BY employeeObjectId"""
LEGAL_REPRESENTATIVES = _with(_LEGAL) + "\nSELECT * FROM legal"
REPRESENTATIVES_PER_CLIENT = _with(_LEGAL) + """,
elements AS (
  SELECT p.clientObjectId, u.a FROM legal_persons p, LATERAL (SELECT unnest(p.addresses) AS a) u
)
SELECT p.clientObjectId, count(DISTINCT p.objectId) AS representatives,
       (SELECT count(DISTINCT e.a.objectId) FROM elements e
         WHERE e.clientObjectId = p.clientObjectId
           AND (trim(e.a.telephoneNumber) <> '' OR trim(e.a.telephoneNumber2) <> '' OR trim(e.a.email) <> '')
       ) AS reachable,
       max(p.updatedAt) AS latestUpdate
FROM legal_persons p WHERE p.clientObjectId IS NOT NULL GROUP BY p.clientObjectId"""
CLIENTS_WITHOUT_LEGAL_REPRESENTATIVE = _with(_RESIDENTIAL, _LEGAL) + """
SELECT clientObjectId, min(afdelingNaam) AS afdelingNaam FROM residential
WHERE clientObjectId IS NOT NULL
  AND clientObjectId NOT IN (SELECT clientObjectId FROM legal WHERE clientObjectId IS NOT NULL)
GROUP BY clientObjectId"""
CLIENTS_WITHOUT_RESPONSIBLE_EMPLOYEE = _with(_RESIDENTIAL, _RESPONSIBLE) + """
SELECT clientObjectId, min(afdelingNaam) AS afdelingNaam FROM residential
WHERE clientObjectId IS NOT NULL
  AND clientObjectId NOT IN (SELECT clientObjectId FROM responsible_strict WHERE clientObjectId IS NOT NULL)
GROUP BY clientObjectId"""

# -- documents, notifications, care plans ---------------------------------------

CARE_AGREEMENTS = _with(_AGREEMENTS) + "\nSELECT * FROM agreements"
CALCULATION_MODULES = _with(_MODULES) + "\nSELECT * FROM modules"
ADMISSION_NOTIFICATIONS = """
SELECT clientObjectId, createdAt, title, subtitle FROM (
  SELECT *, max(CASE WHEN notificationTypeObjectId = 152 THEN createdAt END)
              OVER (PARTITION BY clientObjectId) AS newest
  FROM client_notifications
) WHERE createdAt = newest"""
ADMISSIONS_PER_MONTH = """
SELECT CAST(date_trunc('month', createdAt) AS DATE) AS month, count(DISTINCT clientObjectId) AS clients,
       count(*) AS notifications
FROM (SELECT DISTINCT clientObjectId, createdAt FROM client_notifications WHERE notificationTypeObjectId = 152)
GROUP BY 1 ORDER BY 1"""
CLIENT_TIMELINE = """
WITH target AS (SELECT min(objectId) AS id FROM care_recipients)
SELECT * FROM (
  SELECT 'care_allocations' AS source, dateBegin AS eventDate, dateEnd AS endDate, CAST(NULL AS VARCHAR) AS detail
    FROM care_allocations WHERE clientObjectId = (SELECT id FROM target)
  UNION ALL SELECT 'location_assignments', beginDate, endDate, CAST(locationObjectId AS VARCHAR)
    FROM location_assignments WHERE clientObjectId = (SELECT id FROM target)
  UNION ALL SELECT 'care_orders', beginDate, endDate, CAST(financeTypeObjectId AS VARCHAR)
    FROM care_orders WHERE clientObjectId = (SELECT id FROM target)
  UNION ALL SELECT 'employee_relations', validFrom, validTo, CAST(employeeObjectId AS VARCHAR)
    FROM employee_relations WHERE clientObjectId = (SELECT id FROM target)
  UNION ALL SELECT 'client_files', CAST(updatedAt AS DATE), CAST(NULL AS DATE), filename
    FROM client_files WHERE clientObjectId = (SELECT id FROM target)
  UNION ALL SELECT 'client_notifications', CAST(createdAt AS DATE), CAST(NULL AS DATE), title
    FROM client_notifications WHERE clientObjectId = (SELECT id FROM target)
  UNION ALL SELECT 'careplans', beginDate, endDate, CAST(status AS VARCHAR)
    FROM careplans WHERE clientObjectId = (SELECT id FROM target)
) ORDER BY eventDate NULLS LAST, source"""
ACTIVE_CAREPLANS = _with(_ACTIVE_PLANS) + "\nSELECT * FROM active"
CAREPLAN_DOCUMENTS = _with(_ACTIVE_PLANS, _newest_doc("newest_plan_doc", 32)) + """
SELECT d.*, a.careplanId, a.careplanEmployee, a.startCareplanDate, a.endCareplanDate, a.discussionType,
       a.signatureRequiredActive, a.signedActive
FROM newest_plan_doc d LEFT JOIN active a ON a.clientObjectId IS NOT DISTINCT FROM d.clientObjectId"""
FIRST_CAREPLANS = """
WITH first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY clientObjectId ORDER BY createdAt, objectId) AS rn
    FROM careplans WHERE status IS NOT NULL AND status <> 0
  ) WHERE rn = 1
)
SELECT f.clientObjectId, f.signatureMetadata.signatureRequired AS signatureRequiredFirst, u.sig AS signedFirst,
       f.status AS statusFirstPlan
FROM first f LEFT JOIN LATERAL (SELECT unnest(f.signatureIds) AS sig) u ON true"""

# -- combined reports -------------------------------------------------------------

PAPERWORK_STATUS_PER_WARD = _with(_RESIDENTIAL, _AGREEMENTS, _MODULES, _ACTIVE_PLANS) + """,
pairs AS (
  SELECT DISTINCT afdelingNaam, clientObjectId FROM residential
  WHERE afdelingNaam IS NOT NULL AND clientObjectId IS NOT NULL
)
SELECT afdelingNaam, count(DISTINCT clientObjectId) AS clients,
  count(DISTINCT CASE WHEN EXISTS (SELECT 1 FROM agreements a WHERE a.clientObjectId = p.clientObjectId AND a.Getekend)
                      THEN clientObjectId END) AS signedAgreement,
  count(DISTINCT CASE WHEN EXISTS (SELECT 1 FROM modules m WHERE m.clientObjectId = p.clientObjectId)
                      THEN clientObjectId END) AS calculationModule,
  count(DISTINCT CASE WHEN EXISTS (SELECT 1 FROM active c WHERE c.clientObjectId = p.clientObjectId)
                      THEN clientObjectId END) AS activePlan
FROM pairs p GROUP BY afdelingNaam"""
CAREPLAN_COVERAGE = _with(_IN_CARE, _AGREEMENTS, _ACTIVE_PLANS) + """
SELECT c.clientObjectId,
       EXISTS (SELECT 1 FROM active a WHERE a.clientObjectId = c.clientObjectId) AS hasActivePlan,
       EXISTS (SELECT 1 FROM agreements g WHERE g.clientObjectId = c.clientObjectId) AS hasAgreement,
       (SELECT g.Getekend FROM agreements g WHERE g.clientObjectId = c.clientObjectId) AS agreementSigned
FROM (SELECT DISTINCT clientObjectId FROM in_care WHERE clientObjectId IS NOT NULL) c"""
CLIENT_OVERVIEW = _with(_RESIDENTIAL, _INDICATIONS, _RESPONSIBLE, _AGREEMENTS, _MODULES) + """
SELECT r.clientObjectId, min(r.afdelingNaam) AS afdelingNaam,
  (SELECT string_agg(DISTINCT i.indication, ', ' ORDER BY i.indication) FROM indications i
    WHERE i.clientObjectId = r.clientObjectId) AS indication,
  coalesce((SELECT list(DISTINCT s.employeeObjectId ORDER BY s.employeeObjectId) FROM responsible_strict s
    WHERE s.clientObjectId = r.clientObjectId AND s.employeeObjectId IS NOT NULL), []) AS employeeObjectIds,
  (SELECT g.Getekend FROM agreements g WHERE g.clientObjectId = r.clientObjectId) AS agreementSigned,
  EXISTS (SELECT 1 FROM modules m WHERE m.clientObjectId = r.clientObjectId) AS rekenmodule
FROM residential r WHERE r.clientObjectId IS NOT NULL GROUP BY r.clientObjectId"""
CARE_AGREEMENT_REPORT = _with(_AGREEMENTS, _MODULES) + """
SELECT a.clientObjectId, a.employeeObjectId, a.filename, a.status, a.updatedAt AS updatedAt_x, a.Getekend,
       m.updatedAt AS updatedAt_y, m.Rekenmodule, c.identificationNo, c.bsn AS clientBsn, c.name AS clientName,
       c.gender AS clientGender, c.emailAddress AS clientEmail, c.mobilePhone AS clientMobile
FROM agreements a
LEFT JOIN modules m ON m.clientObjectId IS NOT DISTINCT FROM a.clientObjectId
LEFT JOIN care_recipients c ON c.objectId = a.clientObjectId"""
ENRICH_WITH_CLIENT_INFO = _with(_IN_CARE) + """
SELECT i.*, c.identificationNo, c.bsn AS clientBsn, c.name AS clientName, c.gender AS clientGender,
       c.emailAddress AS clientEmail, c.mobilePhone AS clientMobile
FROM in_care i LEFT JOIN care_recipients c ON c.objectId = i.clientObjectId"""
MERGE_ON_CLIENT = _with(_IN_CARE, _INDICATIONS) + """
SELECT c.*, i.indication, i.startIndicationDate, i.endIndicationDate
FROM in_care c LEFT JOIN indications i ON i.clientObjectId IS NOT DISTINCT FROM c.clientObjectId"""
REPLACE_EXACT_VALUE = """
SELECT objectId, identificationNo, bsn, name, CASE WHEN gender = 'V' THEN 'F' ELSE gender END AS gender,
       emailAddress, mobilePhone
FROM care_recipients"""

# -- periods ------------------------------------------------------------------------

CARE_EPISODES = """
WITH a AS (
  SELECT DISTINCT * FROM care_allocations
  WHERE clientObjectId IS NOT NULL AND dateBegin IS NOT NULL AND (dateEnd IS NULL OR dateEnd >= dateBegin)
),
b AS (SELECT *, coalesce(dateEnd, DATE '9999-12-30') AS e FROM a),
c AS (
  SELECT *, max(e) OVER (PARTITION BY clientObjectId ORDER BY dateBegin, e
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM b
),
d AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR dateBegin > reach + 1 THEN 1 ELSE 0 END)
              OVER (PARTITION BY clientObjectId ORDER BY dateBegin, e ROWS UNBOUNDED PRECEDING) AS episode
  FROM c
)
SELECT clientObjectId, min(dateBegin) AS episodeBegin,
       CASE WHEN bool_or(dateEnd IS NULL) THEN NULL ELSE max(dateEnd) END AS episodeEnd,
       count(*) AS allocations
FROM d GROUP BY clientObjectId, episode"""
LENGTH_OF_STAY = """
WITH a AS (
  SELECT DISTINCT clientObjectId, locationObjectId, beginDate,
         least(coalesce(endDate, CURRENT_DATE), CURRENT_DATE) AS lastDay
  FROM (SELECT DISTINCT * FROM location_assignments) m
  WHERE lower(locationType) = 'main' AND clientObjectId IS NOT NULL
    AND (endDate IS NULL OR endDate >= beginDate)
    AND locationObjectId IN (SELECT objectId FROM care_locations WHERE type = 2)
),
days AS (
  SELECT clientObjectId, locationObjectId, unnest(generate_series(beginDate, lastDay, INTERVAL 1 DAY)) AS d
  FROM a WHERE beginDate <= lastDay
)
SELECT clientObjectId, locationObjectId, count(DISTINCT d) AS days FROM days GROUP BY 1, 2"""
ASSIGNMENTS_OUTSIDE_CARE = _with(_IN_CARE) + """
SELECT DISTINCT m.* FROM main m
WHERE m.clientObjectId IS NOT NULL
  AND NOT EXISTS (
    SELECT 1 FROM care_allocations a
    WHERE a.clientObjectId = m.clientObjectId
      AND (a.dateEnd IS NULL OR a.dateBegin IS NULL OR a.dateEnd >= a.dateBegin)
      AND (m.endLocationDate IS NULL OR m.startLocationDate IS NULL OR m.endLocationDate >= m.startLocationDate)
      AND (a.dateBegin IS NULL OR m.endLocationDate IS NULL OR a.dateBegin <= m.endLocationDate)
      AND (m.startLocationDate IS NULL OR a.dateEnd IS NULL OR m.startLocationDate <= a.dateEnd)
  )"""

# -- data quality ---------------------------------------------------------------------

_RANGED = ("LongType", "IntegerType", "DateType", "TimestampNTZType", "StringType")


def _profile_sql() -> str:
    parts = []
    for t, sch in schemas.SCHEMAS.items():
        for f in sch.fields:
            kind = type(f.dataType).__name__
            if kind in _RANGED:
                lo, hi = f"CAST(min({f.name}) AS VARCHAR)", f"CAST(max({f.name}) AS VARCHAR)"
            else:
                lo = hi = "CAST(NULL AS VARCHAR)"
            parts.append(
                f"SELECT '{t}' AS tableName, '{f.name}' AS columnName, count(*) AS rowCount, "
                f"count(*) - count({f.name}) AS nullCount, count(DISTINCT {f.name}) AS distinctCount, "
                f"{lo} AS minValue, {hi} AS maxValue FROM {t}"
            )
    return "\nUNION ALL ".join(parts)


COLUMN_PROFILE = _profile_sql()

_REFERENCES = (
    ("care_allocations", "clientObjectId", "SELECT objectId FROM care_recipients"),
    ("location_assignments", "clientObjectId", "SELECT objectId FROM care_recipients"),
    ("care_orders", "clientObjectId", "SELECT objectId FROM care_recipients"),
    ("employee_relations", "clientObjectId", "SELECT objectId FROM care_recipients"),
    ("contact_persons", "clientObjectId", "SELECT objectId FROM care_recipients"),
    ("client_files", "clientObjectId", "SELECT objectId FROM care_recipients"),
    ("client_notifications", "clientObjectId", "SELECT objectId FROM care_recipients"),
    ("careplans", "clientObjectId", "SELECT objectId FROM care_recipients"),
    ("employee_relations", "employeeObjectId", "SELECT objectId FROM staff_members"),
    ("client_files", "employeeObjectId", "SELECT objectId FROM staff_members"),
    ("careplans", "employeeObjectId", "SELECT objectId FROM staff_members"),
    ("location_assignments", "locationObjectId", "SELECT objectId FROM care_locations"),
    ("care_locations", "parentObjectId", "SELECT objectId FROM care_locations"),
    ("care_orders", "financeTypeObjectId", "SELECT objectId FROM code_lists WHERE codeSet = 'finance_type'"),
    ("contact_persons", "clientContactRelationTypeId", "SELECT objectId FROM code_lists WHERE codeSet = 'relation_type'"),
    ("care_locations", "roomTypeObjectId", "SELECT objectId FROM code_lists WHERE codeSet = 'room_type'"),
)

DANGLING_REFERENCES = "\nUNION ALL ".join(
    f"SELECT '{t}.{c}' AS reference, count({c}) AS nonNullRefs, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN ({target})) AS dangling, "
    f"count(DISTINCT {c}) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN ({target})) AS distinctDangling FROM {t}"
    for t, c, target in _REFERENCES
)

DUPLICATE_ROWS_REPORT = "\nUNION ALL ".join(
    f"SELECT '{t}' AS tableName, sum(n) AS rows, count(*) AS distinctRows, sum(n) - count(*) AS surplus, "
    f"count(*) FILTER (WHERE n > 1) AS groups FROM (SELECT count(*) AS n FROM {t} GROUP BY ALL)"
    .replace("GROUP BY ALL", "GROUP BY " + ", ".join(schemas.SCHEMAS[t].fieldNames()))
    for t in ("care_allocations", "location_assignments", "care_orders", "employee_relations", "client_notifications")
)

DUPLICATE_CLIENT_IDENTITIES = """
WITH v AS (
  SELECT objectId, 'bsn' AS kind,
         CASE WHEN regexp_full_match(replace(bsn, ' ', ''), '[0-9]+') AND length(replace(bsn, ' ', '')) < 9
              THEN lpad(replace(bsn, ' ', ''), 9, '0') ELSE replace(bsn, ' ', '') END AS value
  FROM care_recipients
  UNION ALL
  SELECT objectId, 'identificationNo', trim(identificationNo) FROM care_recipients
)
SELECT kind, value, list(DISTINCT objectId ORDER BY objectId) AS clientObjectIds,
       count(DISTINCT objectId) AS clients
FROM v WHERE value IS NOT NULL AND value <> ''
GROUP BY kind, value HAVING count(DISTINCT objectId) >= 2"""

CONTACT_DETAIL_COMPLETENESS = """
SELECT gender, count(*) AS clients,
       count(*) FILTER (WHERE coalesce(trim(emailAddress), '') = '') AS noEmail,
       count(*) FILTER (WHERE coalesce(trim(mobilePhone), '') = '') AS noMobile,
       count(*) FILTER (WHERE coalesce(trim(emailAddress), '') = '' AND coalesce(trim(mobilePhone), '') = '') AS neither
FROM care_recipients GROUP BY gender"""

PERIOD_ANOMALIES = "\nUNION ALL ".join(
    f"SELECT '{t}' AS tableName, count(*) AS rows, count(*) FILTER (WHERE {e} < {b}) AS reversed, "
    f"count(*) FILTER (WHERE {b} IS NULL) AS noBegin, count(*) FILTER (WHERE {e} IS NULL) AS openEnded FROM {t}"
    for t, b, e in (
        ("care_allocations", "dateBegin", "dateEnd"),
        ("location_assignments", "beginDate", "endDate"),
        ("care_orders", "beginDate", "endDate"),
        ("employee_relations", "validFrom", "validTo"),
        ("careplans", "beginDate", "endDate"),
    )
)

HEAVY_NOTIFICATION_CLIENTS = """
SELECT clientObjectId, CAST(count(*) AS DOUBLE) AS rowsEstimate FROM client_notifications
GROUP BY clientObjectId HAVING count(*) >= 0.01 * (SELECT count(*) FROM client_notifications)"""


# -- sources ----------------------------------------------------------------------


def _ingest_sql() -> str:
    parts = []
    for t in schemas.TABLES:
        key = schemas.KEYS[t]
        if t in schemas.UNIQUE:
            bad = f"{key} IS NULL OR {key} IN (SELECT {key} FROM {t} GROUP BY {key} HAVING count(*) > 1)"
        else:
            bad = f"{key} IS NULL"
        parts.append(
            f"SELECT '{t}' AS tableName, count(*) AS rowsRead, count(*) FILTER (WHERE NOT ({bad})) AS rowsWritten, "
            f"count(*) FILTER (WHERE {bad}) AS rowsQuarantined FROM {t}"
        )
    return "\nUNION ALL ".join(parts)


INGEST_SOURCE_TABLES = _ingest_sql()

SOURCE_TABLE_CHECK = (
    "WITH declared(tableName, columnName) AS (VALUES "
    + ", ".join(f"('{t}', '{c}')" for t in schemas.TABLES for c in schemas.SCHEMAS[t].fieldNames())
    + """),
stored AS (SELECT table_name, column_name FROM information_schema.columns)
SELECT d.tableName, true AS present,
       coalesce(list(d.columnName ORDER BY d.columnName) FILTER (WHERE s.column_name IS NULL), []) AS missingColumns
FROM declared d LEFT JOIN stored s ON s.table_name = d.tableName AND s.column_name = d.columnName
GROUP BY d.tableName"""
)

SNAPSHOT_SOURCE_TABLE = "SELECT * FROM client_notifications"

AD_HOC_SQL = """
SELECT o.clientObjectId, o.orders, o.firstOrder, c.identificationNo, c.bsn AS clientBsn, c.name AS clientName,
       c.gender AS clientGender, c.emailAddress AS clientEmail, c.mobilePhone AS clientMobile
FROM (SELECT clientObjectId, count(*) AS orders, min(beginDate) AS firstOrder FROM care_orders
      WHERE clientObjectId IS NOT NULL GROUP BY clientObjectId) o
LEFT JOIN care_recipients c ON c.objectId = o.clientObjectId"""

# -- work lists -----------------------------------------------------------------------

SIGNATURE_FOLLOWUP = _with(_RESPONSIBLE, _LEGAL) + """
SELECT p.objectId AS careplanId, p.clientObjectId, p.endDate AS endCareplanDate,
       (SELECT count(*) FROM careplan_signature_requests r WHERE r.carePlanObjectId = p.objectId) AS requests,
       (SELECT max(requestedAt) FROM careplan_signature_requests r WHERE r.carePlanObjectId = p.objectId)
         AS lastRequestedAt,
       coalesce((SELECT list_sort(list(DISTINCT employeeEmail)) FROM responsible_strict e
                 WHERE e.clientObjectId = p.clientObjectId AND trim(employeeEmail) <> ''), []) AS employeeEmails,
       coalesce((SELECT list_sort(list(DISTINCT email)) FROM legal l
                 WHERE l.clientObjectId = p.clientObjectId AND trim(email) <> ''), []) AS representativeEmails
FROM careplans p
WHERE p.status = 1 AND p.endDate >= CURRENT_DATE AND p.signatureMetadata.signatureRequired
  AND coalesce(len(list_filter(p.signatureIds, lambda x: x IS NOT NULL)), 0) = 0"""

READMISSIONS_WITHIN_DAYS = """
WITH episodes AS (""" + CARE_EPISODES + """),
gaps AS (
  SELECT clientObjectId, lag(episodeEnd) OVER (PARTITION BY clientObjectId ORDER BY episodeBegin) AS previousEnd,
         episodeBegin AS returnDate
  FROM episodes
),
stays AS (
  SELECT a.*, l.name FROM location_assignments a JOIN care_locations l ON l.objectId = a.locationObjectId
  WHERE lower(a.locationType) = 'main' AND l.type = 2
),
found AS (
  SELECT g.*, s.locationObjectId, s.name,
         row_number() OVER (PARTITION BY g.clientObjectId, g.returnDate
                            ORDER BY s.beginDate DESC NULLS LAST, s.locationObjectId) AS pick
  FROM gaps g LEFT JOIN stays s ON s.clientObjectId = g.clientObjectId AND s.beginDate <= g.returnDate
                               AND (s.endDate IS NULL OR s.endDate >= g.returnDate)
  WHERE g.returnDate - g.previousEnd <= 30
)
SELECT clientObjectId, previousEnd, returnDate, CAST(returnDate - previousEnd AS INTEGER) AS gapDays,
       locationObjectId, name AS afdelingNaam
FROM found WHERE pick = 1"""

ENRICH_WITH_CLIENT_EXPRESSIONS = """
SELECT n.*, c.identificationNo, c.name || ' (' || c.gender || ')' AS clientLabel,
       CASE WHEN c.objectId IS NOT NULL THEN c.emailAddress IS NULL OR c.emailAddress = '' END AS lacksEmail
FROM client_notifications n LEFT JOIN care_recipients c ON c.objectId = n.clientObjectId"""

NOTIFICATIONS_WITH_WARD = """
WITH stays AS (
  SELECT DISTINCT a.clientObjectId, a.beginDate, a.endDate, l.objectId, l.name
  FROM location_assignments a JOIN care_locations l ON l.objectId = a.locationObjectId
  WHERE lower(a.locationType) = 'main' AND l.type = 2
),
days AS (SELECT DISTINCT clientObjectId, CAST(createdAt AS DATE) AS day FROM client_notifications),
found AS (
  SELECT d.*, s.objectId, s.name,
         row_number() OVER (PARTITION BY d.clientObjectId, d.day ORDER BY s.beginDate DESC NULLS LAST, s.objectId) AS pick
  FROM days d LEFT JOIN stays s ON s.clientObjectId = d.clientObjectId AND s.beginDate <= d.day
                               AND (s.endDate IS NULL OR s.endDate >= d.day)
)
SELECT n.clientObjectId, n.notificationTypeObjectId, n.createdAt, f.objectId AS locationObjectId, f.name AS afdelingNaam
FROM client_notifications n
JOIN found f ON f.clientObjectId = n.clientObjectId AND f.day = CAST(n.createdAt AS DATE) AND f.pick = 1"""

CARE_DURATION_CURVES = """
WITH episodes AS (""" + CARE_EPISODES + """),
stays AS (
  SELECT a.*, l.name FROM location_assignments a JOIN care_locations l ON l.objectId = a.locationObjectId
  WHERE lower(a.locationType) = 'main' AND l.type = 2
),
placed AS (
  SELECT e.*, s.locationObjectId,
         row_number() OVER (PARTITION BY e.clientObjectId, e.episodeBegin
                            ORDER BY s.beginDate DESC NULLS LAST, s.locationObjectId) AS pick
  FROM episodes e LEFT JOIN stays s ON s.clientObjectId = e.clientObjectId AND s.beginDate <= e.episodeBegin
                                   AND (s.endDate IS NULL OR s.endDate >= e.episodeBegin)
  WHERE e.episodeBegin <= CURRENT_DATE
),
lengths AS (
  SELECT locationObjectId, coalesce(episodeEnd <= CURRENT_DATE, FALSE) AS over,
         CAST(CASE WHEN episodeEnd <= CURRENT_DATE THEN episodeEnd ELSE CURRENT_DATE END - episodeBegin + 1 AS INTEGER) AS days
  FROM placed WHERE pick = 1
),
steps AS (
  SELECT locationObjectId, days, count(*) FILTER (WHERE over) AS ended,
         sum(count(*)) OVER (PARTITION BY locationObjectId ORDER BY days DESC) AS atRisk
  FROM lengths GROUP BY locationObjectId, days
)
SELECT locationObjectId, days, CAST(atRisk AS BIGINT) AS atRisk, ended,
       product(1 - ended / atRisk) OVER (PARTITION BY locationObjectId ORDER BY days) AS stayShare
FROM steps WHERE ended > 0"""


WARD_DEMAND_FORECAST = """
WITH RECURSIVE base AS (
  SELECT CASE WHEN CURRENT_DATE = last_day(CURRENT_DATE) THEN CURRENT_DATE
              ELSE last_day(CURRENT_DATE - INTERVAL 1 MONTH) END AS last
),
ends AS (
  SELECT i AS step, CAST(last_day(last - to_months(CAST(12 - i AS INTEGER))) AS DATE) AS day FROM base, range(13) t(i)
),
stays AS (
  SELECT a.* FROM location_assignments a JOIN care_locations l ON l.objectId = a.locationObjectId
  WHERE lower(a.locationType) = 'main' AND l.type = 2 AND a.clientObjectId IS NOT NULL
),
placed AS (
  SELECT clientObjectId, step, locationObjectId AS ward FROM (
    SELECT s.*, e.step, row_number() OVER (PARTITION BY s.clientObjectId, e.step
                                           ORDER BY s.beginDate DESC NULLS LAST, s.locationObjectId) AS pick
    FROM ends e JOIN stays s ON s.beginDate <= e.day AND (s.endDate IS NULL OR s.endDate >= e.day)
  ) WHERE pick = 1
),
wards AS (
  SELECT w.ward,
         (SELECT count(*) FROM placed p WHERE p.ward = w.ward AND p.step < 12) AS starts,
         (SELECT count(*) FROM placed p WHERE p.ward = w.ward AND p.step = 12) AS present,
         (SELECT count(*) FROM placed p WHERE p.ward = w.ward AND p.step > 0 AND NOT EXISTS (
            SELECT 1 FROM placed b WHERE b.clientObjectId = p.clientObjectId AND b.step = p.step - 1)) / 12 AS arrivals
  FROM (SELECT DISTINCT ward FROM placed) w
),
shares AS (
  SELECT a.ward AS x, b.ward AS y, count(*) / any_value(w.starts) AS share
  FROM placed a JOIN placed b ON b.clientObjectId = a.clientObjectId AND b.step = a.step + 1 JOIN wards w ON w.ward = a.ward
  GROUP BY a.ward, b.ward
  UNION ALL SELECT ward, ward, 1 FROM wards WHERE starts = 0
  UNION ALL SELECT NULL, ward, arrivals FROM wards
),
forecast AS (
  SELECT 0 AS month, ward, CAST(present AS DOUBLE) AS clients FROM wards
  UNION ALL
  SELECT any_value(f.month) + 1, s.y, sum(f.clients * s.share)
  FROM (SELECT * FROM forecast UNION ALL SELECT DISTINCT month, CAST(NULL AS BIGINT), CAST(1 AS DOUBLE) FROM forecast) f
  JOIN shares s ON s.x IS NOT DISTINCT FROM f.ward
  WHERE f.month < 12 GROUP BY s.y
)
SELECT CAST(last_day(last + to_months(month)) AS DATE) AS monthEnd, ward AS locationObjectId, clients
FROM forecast, base WHERE month > 0"""


CLIENT_MONTH_FEATURES = _with(_INDICATIONS) + """,
months AS (
  SELECT CAST(last_day(m) AS DATE) AS monthEnd
  FROM range(DATE '2010-01-01', CURRENT_DATE + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(m) WHERE last_day(m) <= CURRENT_DATE
),
known AS (
  SELECT DISTINCT m.monthEnd, a.clientObjectId, a.dateBegin, coalesce(a.dateEnd, DATE '9999-12-30') AS dateEnd
  FROM months m JOIN care_allocations a ON CAST(a.createdAt AS DATE) <= m.monthEnd
  WHERE a.clientObjectId IS NOT NULL AND a.dateBegin <= coalesce(a.dateEnd, DATE '9999-12-30')
),
reached AS (
  SELECT *, max(dateEnd) OVER (PARTITION BY monthEnd, clientObjectId ORDER BY dateBegin, dateEnd
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM known
),
numbered AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR dateBegin > reach + 1 THEN 1 ELSE 0 END)
              OVER (PARTITION BY monthEnd, clientObjectId ORDER BY dateBegin, dateEnd ROWS UNBOUNDED PRECEDING) AS episode
  FROM reached
),
care AS (
  SELECT clientObjectId, monthEnd, min(dateBegin) AS since FROM numbered
  GROUP BY clientObjectId, monthEnd, episode HAVING min(dateBegin) <= monthEnd AND max(dateEnd) >= monthEnd
),
stays AS (
  SELECT c.clientObjectId, c.monthEnd, list_sort(list(DISTINCT a.locationObjectId)) AS ids
  FROM care c JOIN location_assignments a ON a.clientObjectId = c.clientObjectId AND lower(a.locationType) = 'main'
    AND a.locationObjectId IS NOT NULL AND a.beginDate <= c.monthEnd AND coalesce(a.endDate, c.monthEnd) >= c.monthEnd
  GROUP BY ALL
),
funding AS (
  SELECT c.clientObjectId, c.monthEnd, list_sort(list(DISTINCT i.indication)) AS labels
  FROM care c JOIN labelled i ON i.clientObjectId = c.clientObjectId AND i.indication IS NOT NULL
    AND i.startIndicationDate <= c.monthEnd AND coalesce(i.endIndicationDate, c.monthEnd) >= c.monthEnd
  GROUP BY ALL
),
staff AS (
  SELECT c.clientObjectId, c.monthEnd, count(DISTINCT e.employeeObjectId) AS n
  FROM care c JOIN employee_relations e ON e.clientObjectId = c.clientObjectId
    AND e.validFrom <= c.monthEnd AND coalesce(e.validTo, c.monthEnd) >= c.monthEnd
  GROUP BY ALL
),
plans AS (
  SELECT c.clientObjectId, c.monthEnd, count(DISTINCT p.objectId) AS n
  FROM care c JOIN careplans p ON p.clientObjectId = c.clientObjectId AND CAST(p.createdAt AS DATE) <= c.monthEnd
    AND p.beginDate <= c.monthEnd AND coalesce(p.endDate, c.monthEnd) >= c.monthEnd
  GROUP BY ALL
),
recent AS (
  SELECT c.clientObjectId, c.monthEnd, count(*) AS n
  FROM care c JOIN (SELECT DISTINCT * FROM client_notifications) n ON n.clientObjectId = c.clientObjectId
    AND CAST(n.createdAt AS DATE) BETWEEN c.monthEnd - 89 AND c.monthEnd AND CAST(n.receivedAt AS DATE) <= c.monthEnd
  GROUP BY ALL
)
SELECT c.clientObjectId, c.monthEnd, CAST(c.monthEnd - c.since + 1 AS INTEGER) AS daysInCare,
       coalesce(s.ids, []) AS locationObjectIds, coalesce(f.labels, []) AS indications,
       coalesce(e.n, 0) AS employees, coalesce(p.n, 0) AS careplans, coalesce(r.n, 0) AS notifications
FROM care c
LEFT JOIN stays s USING (clientObjectId, monthEnd)
LEFT JOIN funding f USING (clientObjectId, monthEnd)
LEFT JOIN staff e USING (clientObjectId, monthEnd)
LEFT JOIN plans p USING (clientObjectId, monthEnd)
LEFT JOIN recent r USING (clientObjectId, monthEnd)"""


def _changes(dataset: str, statement: str) -> str:
    """Clients with different rows of a dataset 30 days before the reference date and on it."""
    return f"""
SELECT * FROM (
  WITH newer AS ({statement}), older AS ({statement.replace("CURRENT_DATE", "(CURRENT_DATE - 30)")}),
  changed AS (
    SELECT clientObjectId, 1 AS added, 0 AS removed FROM (SELECT * FROM newer EXCEPT ALL SELECT * FROM older)
    UNION ALL
    SELECT clientObjectId, 0, 1 FROM (SELECT * FROM older EXCEPT ALL SELECT * FROM newer)
  )
  SELECT '{dataset}' AS dataset, c.clientObjectId,
         CASE WHEN NOT EXISTS (SELECT 1 FROM older o WHERE o.clientObjectId IS NOT DISTINCT FROM c.clientObjectId) THEN 'new'
              WHEN NOT EXISTS (SELECT 1 FROM newer n WHERE n.clientObjectId IS NOT DISTINCT FROM c.clientObjectId) THEN 'gone'
              ELSE 'changed' END AS change,
         CAST(sum(added) AS BIGINT) AS rowsAdded, CAST(sum(removed) AS BIGINT) AS rowsRemoved
  FROM changed c GROUP BY c.clientObjectId
)"""


DATASET_CHANGES = "\nUNION ALL".join(
    _changes(dataset, statement)
    for dataset, statement in {
        "all_clients": ALL_CLIENTS,
        "clients_in_care": CLIENTS_IN_CARE,
        "main_assignments": MAIN_ASSIGNMENTS,
        "clients_at_locations": CLIENTS_AT_LOCATIONS,
        "residential_clients": RESIDENTIAL_CLIENTS,
        "home_care_clients": HOME_CARE_CLIENTS,
        "psychogeriatric_clients": PSYCHOGERIATRIC_CLIENTS,
        "indications": INDICATIONS,
        "indications_per_client": INDICATIONS_PER_CLIENT,
        "responsible_employees": RESPONSIBLE_EMPLOYEES,
        "legal_representatives": LEGAL_REPRESENTATIVES,
        "care_agreements": CARE_AGREEMENTS,
        "admission_notifications": ADMISSION_NOTIFICATIONS,
        "calculation_modules": CALCULATION_MODULES,
        "active_careplans": ACTIVE_CAREPLANS,
        "careplan_documents": CAREPLAN_DOCUMENTS,
        "first_careplans": FIRST_CAREPLANS,
    }.items()
)

# Query name -> statement.
BY_QUERY: dict[str, str] = {
    "all_clients": ALL_CLIENTS,
    "clients_in_care": CLIENTS_IN_CARE,
    "main_assignments": MAIN_ASSIGNMENTS,
    "clients_at_locations": CLIENTS_AT_LOCATIONS,
    "residential_clients": RESIDENTIAL_CLIENTS,
    "home_care_clients": HOME_CARE_CLIENTS,
    "psychogeriatric_clients": PSYCHOGERIATRIC_CLIENTS,
    "clients_per_ward": CLIENTS_PER_WARD,
    "clients_per_home_care_location": CLIENTS_PER_HOME_CARE_LOCATION,
    "clients_per_psychogeriatric_ward": CLIENTS_PER_PSYCHOGERIATRIC_WARD,
    "cohort_totals": COHORT_TOTALS,
    "care_agreements": CARE_AGREEMENTS,
    "admission_notifications": ADMISSION_NOTIFICATIONS,
    "calculation_modules": CALCULATION_MODULES,
    "active_careplans": ACTIVE_CAREPLANS,
    "careplan_documents": CAREPLAN_DOCUMENTS,
    "first_careplans": FIRST_CAREPLANS,
    "paperwork_status_per_ward": PAPERWORK_STATUS_PER_WARD,
    "careplan_coverage": CAREPLAN_COVERAGE,
    "client_timeline": CLIENT_TIMELINE,
    "admissions_per_month": ADMISSIONS_PER_MONTH,
    "indications": INDICATIONS,
    "indications_per_client": INDICATIONS_PER_CLIENT,
    "indication_history": INDICATION_HISTORY,
    "responsible_employees": RESPONSIBLE_EMPLOYEES,
    "legal_representatives": LEGAL_REPRESENTATIVES,
    "representatives_per_client": REPRESENTATIVES_PER_CLIENT,
    "clients_without_legal_representative": CLIENTS_WITHOUT_LEGAL_REPRESENTATIVE,
    "clients_without_responsible_employee": CLIENTS_WITHOUT_RESPONSIBLE_EMPLOYEE,
    "staff_caseload": STAFF_CASELOAD,
    "funding_mix_per_ward": FUNDING_MIX_PER_WARD,
    "enrich_with_client_info": ENRICH_WITH_CLIENT_INFO,
    "client_overview": CLIENT_OVERVIEW,
    "care_agreement_report": CARE_AGREEMENT_REPORT,
    "merge_on_client": MERGE_ON_CLIENT,
    "replace_exact_value": REPLACE_EXACT_VALUE,
    "locations_by_name": LOCATIONS_BY_NAME,
    "rental_locations": RENTAL_LOCATIONS,
    "residential_rooms": RESIDENTIAL_ROOMS,
    "residential_wards": RESIDENTIAL_WARDS,
    "residential_sites": RESIDENTIAL_SITES,
    "home_care_locations": HOME_CARE_LOCATIONS,
    "psychogeriatric_wards": PSYCHOGERIATRIC_WARDS,
    "employees": EMPLOYEES,
    "location_ancestry": LOCATION_ANCESTRY,
    "location_subtree_census": LOCATION_SUBTREE_CENSUS,
    "location_hierarchy_issues": LOCATION_HIERARCHY_ISSUES,
    "column_profile": COLUMN_PROFILE,
    "dangling_references": DANGLING_REFERENCES,
    "duplicate_rows_report": DUPLICATE_ROWS_REPORT,
    "duplicate_client_identities": DUPLICATE_CLIENT_IDENTITIES,
    "contact_detail_completeness": CONTACT_DETAIL_COMPLETENESS,
    "period_anomalies": PERIOD_ANOMALIES,
    "assignments_outside_care": ASSIGNMENTS_OUTSIDE_CARE,
    "care_episodes": CARE_EPISODES,
    "length_of_stay": LENGTH_OF_STAY,
    "ward_occupancy": WARD_OCCUPANCY,
    "monthly_ward_census": MONTHLY_WARD_CENSUS,
    "heavy_notification_clients": HEAVY_NOTIFICATION_CLIENTS,
    "ingest_source_tables": INGEST_SOURCE_TABLES,
    "source_table_check": SOURCE_TABLE_CHECK,
    "snapshot_source_table": SNAPSHOT_SOURCE_TABLE,
    "ad_hoc_sql": AD_HOC_SQL,
    "signature_followup": SIGNATURE_FOLLOWUP,
    "readmissions_within_days": READMISSIONS_WITHIN_DAYS,
    "enrich_with_client_expressions": ENRICH_WITH_CLIENT_EXPRESSIONS,
    "notifications_with_ward": NOTIFICATIONS_WITH_WARD,
    "care_duration_curves": CARE_DURATION_CURVES,
    "dataset_changes": DATASET_CHANGES,
    "ward_demand_forecast": WARD_DEMAND_FORECAST,
    "client_month_features": CLIENT_MONTH_FEATURES,
}


def at_date(statement: str, day: str) -> str:
    """A statement with ``day`` (YYYY-MM-DD) as its reference date."""
    return statement.replace("CURRENT_DATE", f"DATE '{day}'")
