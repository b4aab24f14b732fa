"""Shared model utilities: versioned storage and reporting of quality metrics against thresholds."""

import logging
import operator
import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date, timedelta
from typing import NamedTuple, TypeVar

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillbook.operators.frames import union_all
from tillbook.sources.files import Location
from tillbook.sources.scratch import new_scratch_path

HOLDOUT_PERIOD = timedelta(days=180)

Model = TypeVar("Model", bound=MLWritable)
_COMPARISONS = {
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QualityCheck:
    """A metric `value` compared with the threshold `bar` by `relation`. Either may be None without holdout data."""

    figure: str
    value: float | None
    relation: str
    bar: float | None

    @property
    def met(self) -> bool:
        return None not in (self.value, self.bar) and _COMPARISONS[self.relation](
            self.value, self.bar
        )

    def __str__(self) -> str:
        outcome = "met" if self.met else "NOT met"
        return (
            f"{self.figure}: {self.value} (bar: {self.relation} {self.bar}, {outcome})"
        )


class ScoringResult(NamedTuple):
    rows: DataFrame
    quality: QualityCheck


class ModelStore:
    """The folder of a fitted model and its `quality.json`; in scratch space unless a path is given.

    Fitting again adds `model-2` and `quality-2.json`, and so on. Readers get the latest fit that was
    finished.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self._spark = spark
        self.location = Location(spark, path or new_scratch_path(spark))
        self._fit, self._next_fit = (
            self._latest("quality") or 1,
            self._latest("quality|model") + 1,
        )
        self._is_prior = False

    @property
    def model_path(self) -> str:
        return f"{self.location}/{self._numbered('model')}"

    def or_prior(
        self,
        train_df: DataFrame,
        label_col: str,
        prior_rows: Sequence[Mapping[str, object]],
    ) -> DataFrame:
        """Return `train_df`, or fall back to `prior_rows` if `label_col` has fewer than two distinct values."""
        if train_df.agg(F.min(label_col) < F.max(label_col)).first()[0]:
            return train_df
        self._is_prior = True
        _log.warning(
            "The order history is too short to learn from, so the model holds only its prior."
        )
        one_row = self._spark.range(1)
        return union_all(
            one_row.withColumns({name: lit(row[name]) for name in row})
            for row in prior_rows
        )

    def keep(self, model: Model) -> Model:
        """Save the model and return the reloaded copy, so that evaluation uses the artifact consumers load."""
        self._fit = self._next_fit
        model.save(self.model_path)
        return type(model).load(self.model_path)

    def keep_table(self, name: str, df: DataFrame) -> DataFrame:
        """Save a tabular model artifact as Parquet and return the reloaded copy."""
        self._fit = self._next_fit
        df.write.parquet(f"{self.model_path}/{name}")
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        return self._spark.read.parquet(f"{self.model_path}/{name}")

    def report(self, predictions: DataFrame, quality: QualityCheck) -> ScoringResult:
        """Log the quality metric and its threshold, and save both with the model."""
        self._fit = self._next_fit
        quality_report = {
            **asdict(quality),
            "met": quality.met,
            "prior_only": self._is_prior,
        }
        self.location.create_json(f"{self._numbered('quality')}.json", quality_report)
        _log.log(logging.INFO if quality.met else logging.WARNING, "%s", quality)
        return ScoringResult(predictions, quality)

    def _numbered(self, name: str) -> str:
        return name if self._fit == 1 else f"{name}-{self._fit}"

    def _latest(self, name_pattern: str) -> int:
        pattern = re.compile(rf"(?:{name_pattern})(?:-(\d+))?(?:\.json)?")
        matches = (pattern.fullmatch(child.name) for child in self.location.children())
        return max((int(match[1] or 1) for match in matches if match), default=0)


def get_latest_order_date(orders: DataFrame) -> date:
    """Return the latest order date, the reference for cutoffs. Defaults to today if no order has a date."""
    return orders.agg(F.max("date_placed")).first()[0] or date.today()
