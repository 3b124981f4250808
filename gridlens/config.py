"""Parameters of the service-request report, in one frozen object.

The values below are the business rules of the report: which requests are reported, how logins
and descriptions are read, which outages count and where the network coordinates live.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime


@dataclass(frozen=True)
class ReportConfig:
    # Requests created on or after this instant are reported.
    since: datetime = datetime(2025, 1, 1)
    # Request subtypes that are reported, compared as exact text.
    subtypes: tuple[str, ...] = ("722", "724", "726", "674", "727", "669")
    # Upper-cased login prefixes that mark an employee login.
    login_prefixes: tuple[str, ...] = ("C", "T", "E")
    # Equipment code named in a description: '8', four digits, five letters or digits.
    equipment_pattern: str = "8[0-9]{4}[A-Za-z0-9]{5}"
    # Keyword rules for the request tag, in priority order: (substring, tag).
    tag_rules: tuple[tuple[str, str], ...] = (("#GML", "#GML"), ("#VCQSD", "#VCQSD"))
    # Tag given when no rule matches.
    tag_default: str = "OUTROS"
    # Watch-list status that marks a group as critical, after stripping and lower-casing.
    task_force_status: str = "força tarefa"
    # Critical flag texts (yes, no) and the suffix of a critical group's label.
    flag_yes: str = "SIM"
    flag_no: str = "NÃO"
    critical_suffix: str = " - CRÍTICO"
    # Outage facts that count: accidental, on the distribution network.
    outage_type: str = "ACIDENTAL"
    network_area: str = "REDE"
    # Equipment types left out of the outage totals (jumpers and consumer units).
    excluded_equipment_types: tuple[str, ...] = ("JP", "BJ", "UC")
    # Equipment type of a transformer post; it forms class 'T', everything else class 'C'.
    transformer_type: str = "PT"
    transformer_class: str = "T"
    other_class: str = "C"
    # Outage look-back window, counted back from as_of; there is no upper bound.
    as_of: datetime = datetime(2026, 7, 1)
    lookback_days: int = 90
    # UTM zone of the pole coordinates (WGS84, southern hemisphere).
    utm_zone: int = 22
    utm_south: bool = True
    # Active pole status in the network register.
    active_pole_status: str = "AT"
    # Dictionary kinds in order_codes.
    kind_status: str = "STATUS"
    kind_subtype: str = "SUBTYPE"
    kind_completion: str = "COMPLETION"
    kind_crew: str = "CREW"

    def with_(self, **changes) -> "ReportConfig":
        return replace(self, **changes)


DEFAULT_CONFIG = ReportConfig()
