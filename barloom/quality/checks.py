"""Data-quality check definitions, their configuration, and the policy that maps results to actions."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from barloom.errors import ConfigError, require
from barloom.functions.rules import any_null, quoted
from barloom.schemas import OHLC

# Ordered from least to most strict.
ACTIONS = ("NONE", "OBSERVE", "QUARANTINE", "CLEAN", "BLOCK")

# Check severity -> result status -> minimum required action.
SEVERITY_POLICY = {
    "WARN": {"WARN": "OBSERVE", "FAIL": "QUARANTINE"},
    "FAIL": {"WARN": "QUARANTINE", "FAIL": "BLOCK"},
}


@dataclass(frozen=True, kw_only=True)
class Check:
    """Base check: passes if no row is invalid, warns if the valid ratio is at least ``mostly``, and fails otherwise."""

    name: str
    mostly: float = 1.0
    severity: str = "WARN"
    on_warn: str = "OBSERVE"
    on_fail: str = "OBSERVE"

    def __post_init__(self) -> None:
        require(0 <= self.mostly <= 1, f"{self.name}: mostly must lie between 0 and 1")
        require(
            self.severity in SEVERITY_POLICY,
            f"{self.name}: unknown severity {self.severity}",
        )
        require(
            {self.on_warn, self.on_fail} <= set(ACTIONS),
            f"{self.name}: actions must be among {ACTIONS}",
        )

    @property
    def covers_all_rows(self) -> bool:
        """Whether the check evaluates every row."""
        return True

    def action_for(self, status: str) -> str:
        """Return the stricter of the severity policy's action and the configured action for ``status``."""
        if status == "PASS":
            return "OBSERVE"
        configured_action = self.on_warn if status == "WARN" else self.on_fail
        return max(
            SEVERITY_POLICY[self.severity][status], configured_action, key=ACTIONS.index
        )


@dataclass(frozen=True, kw_only=True)
class RowCheck(Check):
    """Evaluates the SQL predicate ``invalid`` on the rows matching ``where``, or on ``sample_percent`` of them."""

    invalid: str
    where: str = "true"
    sample_percent: float = 100

    def __post_init__(self) -> None:
        super().__post_init__()
        require(
            0 < self.sample_percent <= 100,
            f"{self.name}: sample_percent must be above 0 and at most 100",
        )
        require(
            "CLEAN" not in (self.on_warn, self.on_fail),
            f"{self.name}: only a uniqueness check can CLEAN",
        )

    @property
    def covers_all_rows(self) -> bool:
        """Whether the check runs without a row filter or sampling."""
        return self.where == "true" and self.sample_percent == 100

    @property
    def condition(self) -> str:
        """SQL predicate that matches exactly the affected rows."""
        return f"coalesce(({self.where}) AND ({self.invalid}), false)"


@dataclass(frozen=True, kw_only=True)
class UniqueCheck(Check):
    """Counts all but the first row per key as invalid. Nulls compare as equal."""

    columns: tuple[str, ...]

    @property
    def condition(self) -> str:
        """SQL predicate that matches exactly the affected rows."""
        return (
            f"count(*) OVER (PARTITION BY {', '.join(map(quoted, self.columns))}) > 1"
        )


def not_null(
    columns: Sequence[str],
    name: str = "not_null",
    per_column: bool = True,
    **options: Any,
) -> list[Check]:
    """Build not-null checks: one per column, or a single check across all ``columns``."""
    groups = (
        {f"{name}:{column}": [column] for column in columns}
        if per_column
        else {name: columns}
    )
    return [
        RowCheck(name=check_name, invalid=any_null(group), **options)
        for check_name, group in groups.items()
    ]


def value_range(
    column: str,
    name: str = "value_range",
    above: float | None = None,
    at_least: float | None = None,
    below: float | None = None,
    at_most: float | None = None,
    allow_null: bool = False,
    **options: Any,
) -> list[Check]:
    """Build a range check with exclusive (``above``, ``below``) or inclusive (``at_least``, ``at_most``) bounds."""
    bounds_by_op = {"<=": above, "<": at_least, ">=": below, ">": at_most}
    violations = [
        f"{quoted(column)} {op} {bound}"
        for op, bound in bounds_by_op.items()
        if bound is not None
    ]
    require(bool(violations), f"{name}: a range needs a bound")
    return [
        RowCheck(
            name=name,
            invalid=_with_null_policy([column], violations, allow_null),
            **options,
        )
    ]


def ohlc_invariant(
    columns: Sequence[str] = OHLC,
    name: str = "ohlc_invariant",
    allow_null: bool = False,
    **options: Any,
) -> list[Check]:
    """Build a check that a bar's prices lie between its low and high. ``columns`` are open, high, low and close."""
    open_, high, low, close = map(quoted, columns)
    violations = [
        f"{high} < greatest({open_}, {close})",
        f"{low} > least({open_}, {close})",
    ]
    return [
        RowCheck(
            name=name,
            invalid=_with_null_policy(columns, violations, allow_null),
            **options,
        )
    ]


def uniqueness(
    columns: Sequence[str], name: str = "uniqueness", **options: Any
) -> list[Check]:
    """Build a check that ``columns`` form a unique key."""
    return [UniqueCheck(name=name, columns=tuple(columns), **options)]


def _with_null_policy(
    columns: Sequence[str], violations: Sequence[str], allow_null: bool
) -> str:
    has_null = any_null(columns)
    has_violation = " OR ".join(violations)
    return (
        f"NOT ({has_null}) AND ({has_violation})"
        if allow_null
        else f"{has_null} OR {has_violation}"
    )


_CHECK_BUILDERS = {
    builder.__name__: builder
    for builder in (not_null, value_range, ohlc_invariant, uniqueness)
}


def checks_from_config(entries: Iterable[Mapping[str, Any]]) -> list[Check]:
    """Build checks from config entries with a ``check`` type and its arguments. ``enabled = false`` skips an entry."""
    checks = []
    for entry in entries:
        arguments = dict(entry)
        check_type = arguments.pop("check", None)
        if not arguments.pop("enabled", True):
            continue
        require(
            check_type in _CHECK_BUILDERS,
            f"unknown check {check_type!r}; known are {sorted(_CHECK_BUILDERS)}",
        )
        try:
            checks += _CHECK_BUILDERS[check_type](**arguments)
        except TypeError as error:
            raise ConfigError(f"{check_type}: {error}") from error
    require(
        len({check.name for check in checks}) == len(checks),
        "two checks have the same name",
    )
    return checks
