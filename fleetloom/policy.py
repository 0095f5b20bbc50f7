"""Configurable business rules for a fleet."""

import json
from dataclasses import dataclass, fields

# Canonical names of the maintenance service types.
SERVICE_TYPES = (
    "Engine Overhaul",
    "Tire Rotation",
    "Oil Change",
    "Brake Inspection",
    "Transmission Service",
    "Battery Replacement",
    "Air Filter Replacement",
    "Coolant Flush",
    "Wheel Alignment",
    "Full Vehicle Inspection",
    "Exhaust System Check",
    "Fuel System Cleaning",
    "Suspension Check",
    "AC Service",
    "Electrical System Audit",
)

# Workshop visits on these dates are flagged as holiday visits.
WORKSHOP_HOLIDAYS = (
    "2024-01-26",
    "2024-08-15",
    "2024-10-02",
    "2024-12-25",
    "2025-01-26",
    "2025-08-15",
    "2025-10-02",
    "2025-12-25",
    "2026-01-26",
)

# Annual company holidays, in MM-dd format.
YEARLY_HOLIDAYS = ("01-26", "08-15", "10-02", "12-25")


def _has_compatible_type(value: object, default: object) -> bool:
    if isinstance(default, tuple):
        return isinstance(value, tuple) and all(
            _has_compatible_type(item, default[0]) for item in value
        )
    return type(value) is type(default) or (type(value), type(default)) == (int, float)


@dataclass(frozen=True)
class Policy:
    """Thresholds and value lists used by the business rules. Numeric pairs are inclusive ranges."""

    # Vehicle registry. Natural gas vehicles are rejected unless CNG and LNG are added to fuel_types.
    fuel_types: tuple[str, ...] = ("Petrol", "Diesel", "Electric", "Hybrid")
    placeholder_models: tuple[str, ...] = ("unknown", "model xxxxxxxxxxxxxxxxxxxx")
    max_model_length: int = 50
    first_mfg_year: int = 2000
    max_kmpl: float = 50.0

    # Driver assignments.
    first_assignment_year: int = 2000
    daily_rates: tuple[float, float] = (300.0, 100_000.0)

    # Maintenance schedules. refused_service_types are recognized but excluded from the maintenance table.
    service_types: tuple[str, ...] = SERVICE_TYPES
    refused_service_types: tuple[str, ...] = ("AC Service",)
    service_years: tuple[int, int] = (2018, 2029)
    max_services_per_year: int = 12
    workshop_holidays: tuple[str, ...] = WORKSHOP_HOLIDAYS
    yearly_holidays: tuple[str, ...] = YEARLY_HOLIDAYS

    # Fuel receipts.
    fuel_years: tuple[int, int] = (2000, 2029)
    liters: tuple[float, float] = (1.0, 1000.0)
    max_odometer_km: float = 2_000_000.0
    min_refuel_gap_seconds: int = 3600
    max_leg_km: float = 5000.0

    # Restricted zones. The area is in square degrees.
    max_zone_name_length: int = 100
    global_zone_degrees: tuple[float, float] = (170.0, 350.0)
    min_zone_area: float = 0.0
    unenforced_zones: tuple[str, ...] = ("Zone_T",)

    # Driving. If strike_per_zone is False, a reading counts as one strike even where several zones overlap.
    speed_limit: int = 110
    max_speed: int = 200
    strike_per_zone: bool = True
    suspension_strikes: int = 10
    deduction_percent: int = 5
    max_paid_days: int = 3650

    # Fuel audit. Unless skip_all_days_off is True, a weekend or holiday with any workshop visit
    # is audited as a working day.
    tolerated_kmpl_drop_percent: int = 12
    skip_all_days_off: bool = False

    def __post_init__(self):
        for field in fields(self):
            if not _has_compatible_type(getattr(self, field.name), field.default):
                raise TypeError(f"{field.name} must be a value like {field.default!r}")

    @classmethod
    def from_json(cls, text: str) -> "Policy":
        """Build a policy from a JSON object that overrides the defaults. Unknown fields raise an error."""
        overrides = json.loads(text)
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in overrides.items()
            }
        )


DEFAULT_POLICY = Policy()
