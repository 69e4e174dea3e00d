"""The programme's business rules: ID formats, evidence criteria and signal thresholds."""

import json
import re
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from datetime import date

# The seven competency domains, and the abbreviations that course offices use for three of them.
DOMAINS = (
    "Knowledge for Practice",
    "Patient Care",
    "Interprofessional Collaboration",
    "Professionalism",
    "Interpersonal and Communication Skills",
    "Systems-Based Practice",
    "Practice-Based Learning and Improvement",
)
DOMAIN_ABBREVIATIONS = {
    "KP": "Knowledge for Practice",
    "PC": "Patient Care",
    "IPC": "Interprofessional Collaboration",
}

# Sentinel matriculation years in the roster, mapped to their data quality flags.
YEAR_SENTINELS = {"9999": "likely_null_sentinel", "1900": "suspicious_value"}


@dataclass(frozen=True)
class Rules:
    """Business rules that each programme can configure.

    Attributes:
        id_prefix: Alphabetic prefix of a learner ID.
        id_width: Minimum number of digits in a learner ID.
        domains: Canonical competency labels.
        domain_abbreviations: Abbreviations mapped to their canonical labels.
        year_sentinels: Sentinel matriculation years mapped to their quality flags.
        pass_mark: Raw score value that indicates a pass.
        fail_mark: Raw score value that indicates a fail.
        window_start: First day of the academic year.
        window_end: Last day of the academic year.
        active_status: Roster status of the learners who are benchmarked.
        require_known_session: Whether evidence must come from a session in the session list.
        min_events: Minimum evidence rows in a domain to evaluate a learner and use them as a peer.
        min_peers: Minimum number of peers for a reliable benchmark.
        gap_threshold: Gap from the benchmark, as a fraction, that triggers a signal.
    """

    id_prefix: str = "LR"
    id_width: int = 4
    domains: tuple[str, ...] = DOMAINS
    domain_abbreviations: Mapping[str, str] = field(
        default_factory=DOMAIN_ABBREVIATIONS.copy
    )
    year_sentinels: Mapping[str, str] = field(default_factory=YEAR_SENTINELS.copy)
    pass_mark: str = "P"
    fail_mark: str = "F"
    window_start: date = date(2024, 8, 1)
    window_end: date = date(2025, 6, 30)
    active_status: str = "Active"
    require_known_session: bool = False
    min_events: int = 2
    min_peers: int = 3
    gap_threshold: float = 0.10

    def __post_init__(self) -> None:
        if not re.fullmatch("[A-Z]+", self.id_prefix):
            raise ValueError(
                f"id_prefix must be capital letters, not {self.id_prefix!r}"
            )
        if self.window_start > self.window_end:
            raise ValueError("window_start lies after window_end")
        if (
            min(self.id_width, self.min_events, self.min_peers) < 1
            or self.gap_threshold <= 0
        ):
            raise ValueError(
                "id_width, min_events, min_peers and gap_threshold must be positive"
            )

    @classmethod
    def from_json(cls, text: str) -> "Rules":
        """Parse rules from a JSON object with ISO dates. Omitted fields keep their defaults."""
        parsers = {
            "domains": tuple,
            "window_start": date.fromisoformat,
            "window_end": date.fromisoformat,
        }
        overrides = json.loads(text)
        parsed = {
            key: parse(overrides[key])
            for key, parse in parsers.items()
            if key in overrides
        }
        return cls(**{**overrides, **parsed})

    def to_json(self) -> str:
        """Serialize the rules to the format that `from_json` accepts."""
        return json.dumps(asdict(self), default=date.isoformat)

    @property
    def domain_aliases(self) -> dict[str, str]:
        """Mapping from each accepted domain alias to its canonical label."""
        return {**{label: label for label in self.domains}, **self.domain_abbreviations}


DEFAULT_RULES = Rules()
