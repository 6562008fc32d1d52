"""Defaults shared across the library and the per-run settings that override them."""

from dataclasses import asdict, dataclass
from datetime import date
from fractions import Fraction
from itertools import pairwise

SEED = 42
TEST_SHARE = Fraction(1, 5)

RETAINED = "retained_180"
CHURNED = "churn_365"
TARGETS = (RETAINED, CHURNED)

# Probabilities above this threshold are assigned to class 1.
DECISION_THRESHOLD = 0.5


@dataclass(frozen=True)
class LabelWindows:
    """Windows, in days, in which a repeat donation counts toward each label. Changing them does not rename labels."""

    retention_days: int = 180
    churn_days: int = 365

    def __post_init__(self):
        if min(self.retention_days, self.churn_days) < 1:
            raise ValueError("A label window must be at least one day long")

    def by_target(self) -> dict[str, int]:
        return {RETAINED: self.retention_days, CHURNED: self.churn_days}


@dataclass(frozen=True)
class AgeGroups:
    """Named age bins with increasing ``edges``. Bins are right-inclusive; the first also includes its lower edge."""

    edges: tuple[float, ...] = (0, 25, 35, 45, 60, 120)
    names: tuple[str, ...] = ("18-25", "26-35", "36-45", "46-60", "60+")

    def __post_init__(self):
        if not 0 < len(self.names) == len(self.edges) - 1 or any(
            low >= high for low, high in pairwise(self.edges)
        ):
            raise ValueError(
                "Age groups need rising edges, and one name for each range between them"
            )


DEFAULT_WINDOWS = LabelWindows()


@dataclass(frozen=True)
class RunSettings:
    """Training run configuration. ``reference_date`` only affects segmentation and defaults to the data horizon."""

    windows: LabelWindows = DEFAULT_WINDOWS
    seed: int = SEED
    test_share: Fraction = TEST_SHARE
    age_groups: AgeGroups = AgeGroups()
    reference_date: date | None = None

    def __post_init__(self):
        if not 0 < self.test_share < 1 or self.seed < 0:
            raise ValueError(
                "The test share must lie between 0 and 1, and the seed must not be negative"
            )

    def to_document(self) -> dict:
        return asdict(self)

    @classmethod
    def from_document(cls, document: dict) -> "RunSettings":
        return cls(
            LabelWindows(**document["windows"]),
            document["seed"],
            Fraction(document["test_share"]),
            AgeGroups(
                **{
                    name: tuple(values)
                    for name, values in document["age_groups"].items()
                }
            ),
            document["reference_date"]
            and date.fromisoformat(document["reference_date"]),
        )


DEFAULT_SETTINGS = RunSettings()
