"""Business constants and run parameters.

Every constant the datasets depend on lives in one immutable object, next to the
reference date ``as_of``.  Datasets take a ``Settings`` so that a run can change
the reference date or a code list without touching code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Settings:
    # Reference date; None means the session's current date.
    as_of: dt.date | None = None

    # Location type code of a room.
    room_type: int = 1
    # Two-level site repair: rooms whose site is `repair_site_id` are shown
    # under `repair_target_id`, named `repair_name` (None: the stored name of
    # the target location).
    repair_site_id: int = 1
    repair_target_id: int = 464
    repair_name: str | None = None
    # Home-care district ids.
    home_care_ids: tuple[int, ...] = (98, 270, 271, 272, 273)
    # Name fragments of rented-out locations (case-insensitive substrings).
    rental_fragments: tuple[str, ...] = ("Huur", "prins willemhof")
    # Psychogeriatric ward ids.
    pg_ward_ids: tuple[int, ...] = (
        48, 71, 111, 125, 138, 163, 186, 213, 230, 236, 237, 238, 239, 490, 507, 524, 533,
    )
    # Location assignment type of the main stay (compared ignoring case).
    main_assignment_type: str = "MAIN"
    # Finance descriptions that are not billable care (exact match).
    excluded_funding: tuple[str, ...] = (
        "Indicatievrije WLZ", "Interne doorbelasting", "Niet declarabel", "Onderaannemerschap",
    )
    # Funding relabelling rules, applied in order: a description containing the
    # first text (case-sensitive) becomes the second.
    funding_labels: tuple[tuple[str, str], ...] = (
        ("AWBZ extramuraal", "WLZ"),
        ("Wet maatschappelijke ondersteuning", "WMO"),
        ("Zorgverzekeringswet", "ZVW"),
        ("Paramedische Eerstelijnszorg", "PEZ"),
    )
    # Relation type fragment of a legal representative (case-insensitive).
    legal_fragment: str = "wettelijke"
    # Care plan status codes: 0 draft, 1 active, 2 old.
    careplan_draft_status: int = 0
    careplan_active_status: int = 1
    # Care plan discussion type labels by code.
    discussion_labels: tuple[tuple[int, str], ...] = (
        (0, "Is besproken en akkoord"),
        (1, "wordt later besproken"),
        (2, "wordt niet besproken"),
        (3, "niet akkoord"),
    )
    # Document tags.
    agreement_tag: int = 14
    careplan_tag: int = 32
    # File-name marker of a signed agreement (case-sensitive substring; note
    # that it also matches 'ongetekend' and misses 'Getekend').
    signed_marker: str = "getekend"
    # Notification type of an admission into care.
    admission_type: int = 152
    # Calculation-module fragment (case-insensitive) and deleted document status.
    calc_module_fragment: str = "rekenmodule"
    deleted_status: int = 3
    # Extra knobs not tied to the source system.
    extra: dict = field(default_factory=dict, compare=False)

    def with_(self, **changes) -> "Settings":
        """A copy with some fields changed."""
        return replace(self, **changes)

    def as_of_col(self) -> Column:
        """The reference date as a Column (current_date() when unset)."""
        if self.as_of is None:
            return F.current_date()
        return F.lit(self.as_of).cast("date")


DEFAULT = Settings()
