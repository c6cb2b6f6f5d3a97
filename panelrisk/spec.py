"""Column roles, dates and business constants shared across jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, fields
from datetime import date

from pyspark.sql.types import StringType, StructType

KEY = "customer_id"
DATE = "s_2"
LABEL = "target"
SPLIT = "split_name"
SCORE = "y_hat"

TRAIN, TEST1, TEST2 = SPLITS = ("train", "test1", "test2")
SEED = 42

# Statement columns that hold category codes, not amounts.
CATEGORICALS = (
    "b_30",
    "b_38",
    "d_114",
    "d_116",
    "d_117",
    "d_120",
    "d_126",
    "d_63",
    "d_64",
    "d_66",
    "d_68",
)

# Feature columns in the lender's saved splits. Each of its saved models uses a subset of them.
STANDARD_FEATURES = tuple("""
    p_1_mean p_1_mean_3m p_1_min_6m b_1_mean_3m b_2_min_3m b_3_max b_15_mean_6m b_15_mean_12m s_3_std_3m
    s_4_mean_9m s_18_mean_3m s_18_mean_6m d_1_mean_3m d_1_std_12m d_2_mean d_3_max_6m d_4_mean_9m r_1_max_3m
    r_2_sum s_2_days_since_last_statement d_to_r_ratio b_30_1_0_ever_response_3m b_38_10_0_response_rate_6m
    d_68_6_0_response_rate_12m
    """.split())

# Acceptance policies, strictest first: each accepts a probability of default below its threshold.
POLICIES = {"conservative": 0.6, "standard": 0.65, "aggressive": 0.93}
THRESHOLDS = tuple(POLICIES.values())
STANDARD_THRESHOLD = POLICIES["standard"]

# Monthly revenue from a non-defaulting customer, as fractions of average balance and average spend.
BALANCE_YIELD = 0.02
SPEND_YIELD = 0.001


@dataclass(frozen=True)
class PanelSpec:
    """Column roles and reference dates for building features from a statement panel.

    Trailing windows end on ``as_of``, while lifetime statistics, recency and the label use every statement
    up to ``cutoff``. Set both to the same date for point-in-time correct features.
    """

    measures: tuple[str, ...]
    categoricals: tuple[str, ...] = ()
    text_categoricals: tuple[str, ...] = ()
    as_of: date = date(2018, 3, 31)
    cutoff: date = date(2018, 4, 30)
    horizons: tuple[int, ...] = (3, 6, 9, 12)
    exposure_start: date = date(2017, 10, 1)
    exposure_end: date = date(2018, 3, 31)
    balance: str = "b_15"
    spend: str = "s_18"
    codes_in_families: bool = True

    def __post_init__(self):
        if self.cutoff < self.as_of:
            raise ValueError(
                f"the cutoff {self.cutoff} lies before the as-of date {self.as_of}"
            )

    @classmethod
    def of(
        cls,
        schema: StructType,
        categoricals: tuple[str, ...] = CATEGORICALS,
        **overrides,
    ) -> PanelSpec:
        """Infer column roles from a schema. All columns except the key, date, label and categoricals are measures."""
        categorical_fields = [field for field in schema if field.name in categoricals]
        return cls(
            measures=tuple(
                name
                for name in schema.names
                if name not in (KEY, DATE, LABEL, *categoricals)
            ),
            categoricals=tuple(field.name for field in categorical_fields),
            text_categoricals=tuple(
                field.name
                for field in categorical_fields
                if field.dataType == StringType()
            ),
            **overrides,
        )

    def to_json(self) -> dict:
        """Return the spec as a JSON-serializable dict, to be saved with a feature matrix or a model."""
        return {
            name: str(value) if isinstance(value, date) else value
            for name, value in asdict(self).items()
        }

    @classmethod
    def from_json(cls, data: Mapping) -> PanelSpec:
        """Deserialize a spec from the output of ``to_json``."""
        tuples = {
            name: tuple(value)
            for name, value in data.items()
            if isinstance(value, list)
        }
        dates = {
            f.name: date.fromisoformat(data[f.name])
            for f in fields(cls)
            if isinstance(f.default, date)
        }
        return cls(**{**data, **tuples, **dates})

    @property
    def active_months(self) -> int:
        """The shortest trailing window, in months. Customers with a statement in this window are active."""
        return min(self.horizons)

    def family(self, prefix: str) -> tuple[str, ...]:
        """Return the numeric columns whose names start with ``prefix``, such as ``d_`` for delinquency."""
        numeric_categoricals = [
            name for name in self.categoricals if name not in self.text_categoricals
        ]
        numeric_columns = [
            *self.measures,
            *(numeric_categoricals if self.codes_in_families else ()),
        ]
        return tuple(name for name in numeric_columns if name.startswith(prefix))
