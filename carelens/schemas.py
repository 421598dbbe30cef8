"""Declared schemas of the twelve source tables.

Timestamps are local wall time without zone (``TIMESTAMP_NTZ``); dates are
``DATE``.  ``KEYS`` names the column that identifies a row for validation:
``objectId`` where the table has its own key, else ``clientObjectId``.
``UNIQUE`` lists the tables whose ``objectId`` is declared unique.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

L, S, I, B, D, TS = LongType(), StringType(), IntegerType(), BooleanType(), DateType(), TimestampNTZType()


def _struct(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


_ADDRESS = _struct(("objectId", L), ("telephoneNumber", S), ("telephoneNumber2", S), ("email", S))
_SIGNATURE_METADATA = _struct(("discussionType", I), ("signatureRequired", B))

SCHEMAS: dict[str, StructType] = {
    "care_recipients": _struct(
        ("objectId", L), ("identificationNo", S), ("bsn", S), ("name", S), ("gender", S),
        ("emailAddress", S), ("mobilePhone", S),
    ),
    "care_locations": _struct(
        ("objectId", L), ("name", S), ("parentObjectId", L), ("type", I),
        ("intramuralLocation", B), ("roomTypeObjectId", L),
    ),
    "code_lists": _struct(("codeSet", S), ("objectId", L), ("description", S), ("categoryObjectId", L)),
    "staff_members": _struct(("objectId", L), ("emailAddress", S), ("dateOfBirth", D)),
    "care_allocations": _struct(("clientObjectId", L), ("createdAt", TS), ("dateBegin", D), ("dateEnd", D)),
    "location_assignments": _struct(
        ("clientObjectId", L), ("locationObjectId", L), ("locationType", S), ("beginDate", D), ("endDate", D),
    ),
    "care_orders": _struct(("clientObjectId", L), ("financeTypeObjectId", L), ("beginDate", D), ("endDate", D)),
    "employee_relations": _struct(
        ("clientObjectId", L), ("employeeObjectId", L), ("relationName", S), ("validFrom", D),
        ("validTo", D), ("createdAt", TS),
    ),
    "contact_persons": _struct(
        ("objectId", L), ("clientObjectId", L), ("clientContactRelationTypeId", L), ("firstName", S),
        ("birthNamePrefix", S), ("birthName", S), ("updatedAt", TS), ("addresses", ArrayType(_ADDRESS)),
    ),
    "client_files": _struct(
        ("objectId", L), ("clientObjectId", L), ("employeeObjectId", L), ("filename", S),
        ("description", S), ("status", I), ("updatedAt", TS), ("tagIds", ArrayType(L)),
    ),
    "client_notifications": _struct(
        ("clientObjectId", L), ("notificationTypeObjectId", L), ("createdAt", TS), ("receivedAt", TS),
        ("title", S), ("subtitle", S),
    ),
    "careplans": _struct(
        ("objectId", L), ("clientObjectId", L), ("employeeObjectId", L), ("status", I), ("beginDate", D),
        ("endDate", D), ("createdAt", TS), ("signatureMetadata", _SIGNATURE_METADATA),
        ("signatureIds", ArrayType(L)),
    ),
}

TABLES: tuple[str, ...] = tuple(SCHEMAS)

KEYS: dict[str, str] = {
    "care_recipients": "objectId",
    "care_locations": "objectId",
    "code_lists": "objectId",
    "staff_members": "objectId",
    "care_allocations": "clientObjectId",
    "location_assignments": "clientObjectId",
    "care_orders": "clientObjectId",
    "employee_relations": "clientObjectId",
    "contact_persons": "objectId",
    "client_files": "objectId",
    "client_notifications": "clientObjectId",
    "careplans": "objectId",
}

UNIQUE: frozenset[str] = frozenset(
    {"care_recipients", "care_locations", "staff_members", "contact_persons", "client_files", "careplans"}
)


def schema(name: str) -> StructType:
    """Declared schema of a source table."""
    return SCHEMAS[name]
