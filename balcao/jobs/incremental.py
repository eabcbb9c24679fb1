"""Incrementally load newly received sales into the curated sales and monthly revenue tables.

Load ``n`` writes three outputs under the output location, in this order:

* ``sales/load_number=n``: the curated sales for the load;
* ``monthly/load_number=n``: a snapshot of the monthly revenue table after the load;
* ``ledger/load-n.json``: the commit record that marks the load as complete.

Each attempt first records its arrival-time window. A load that fails after writing its sales is resumed with the same
window, and one that fails earlier leaves no data behind. Windows are contiguous and never overlap, so no sale is
written twice, and a late-arriving sale still counts towards the month in which it was made.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balcao.functions.money import money_sum
from balcao.operators.cleaning import normalize_dates_to_iso
from balcao.operators.enrichment import curate_sales
from balcao.operators.skew import repartition_if_few_splits
from balcao.reports.revenue import monthly_totals
from balcao.rules import STANDARD_RATES, Rates
from balcao.sources.folders import Folder, resolve_output_folder
from balcao.sources.ledger import CommitLog
from balcao.sources.tables import read_sales_received_between, write_part_if_absent

log = logging.getLogger(__name__)

_MONTHLY_SCHEMA = "month_end DATE, rows_added BIGINT, gross_added DOUBLE, rows_after BIGINT, gross_after DOUBLE"


@dataclass(frozen=True)
class Load:
    """A batch of sales received in the window ``[start, end)``. ``None`` leaves that side unbounded."""

    number: int
    start: datetime | None
    end: datetime | None

    @classmethod
    def from_entry(cls, number: int, entry: dict) -> "Load":
        return cls(
            number,
            *(
                entry[key] and datetime.fromisoformat(entry[key])
                for key in ("start", "end")
            ),
        )

    def as_entry(self) -> dict:
        return {
            "start": self.start and self.start.isoformat(),
            "end": self.end and self.end.isoformat(),
        }


def plan_loads(cutoffs: Sequence[datetime], take_rest: bool = False) -> list[Load]:
    """Return one load per cutoff. ``take_rest`` appends a final open-ended load, which no other load can follow."""
    if any(earlier >= later for earlier, later in pairwise(cutoffs)):
        raise ValueError("cutoffs must ascend")
    bounds = [None, *cutoffs, None] if take_rest else [None, *cutoffs]
    return [
        Load(number, start, end)
        for number, (start, end) in enumerate(pairwise(bounds), start=1)
    ]


def read_loaded_sales(folder: Folder) -> DataFrame:
    """Read the curated sales from all completed loads in ``folder``."""
    return _read_completed_loads(folder, "sales")


class IncrementalLoader:
    """Incrementally loads the raw sales at ``source`` into the tables under ``output``."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        rates: Rates = STANDARD_RATES,
        date_format: str | None = None,
    ):
        self._spark = spark
        self._source = source
        self._rates = rates
        self._date_format = date_format
        self._folder = resolve_output_folder(spark, output, source)
        self._ledger, self._attempts = _ledger(self._folder), CommitLog(
            self._folder / "ledger", "attempt"
        )

    def run(self, loads: Sequence[Load]) -> list[Load]:
        """Run the loads in order, skipping those already completed, and return the ones that ran."""
        last, executed = self.last_load(), []
        for load in loads:
            if (
                last
                and 0 < load.number <= last.number
                and load == self._recorded(load.number)
            ):
                log.info("load %d is already complete", load.number)
                continue
            _validate_next_load(load, last)
            self._load(load)
            executed.append(last := load)
        return executed

    def load_until(self, cutoff: datetime) -> list[Load]:
        """Resume any interrupted load, then load new sales received before ``cutoff``, which must be in the past."""
        resumed = (
            self.run([interrupted]) if (interrupted := self._stopped_load()) else []
        )
        last = self.last_load() or Load(0, None, None)
        if last.end is not None and cutoff <= last.end:
            return resumed
        return resumed + self.run([Load(last.number + 1, last.end, cutoff)])

    def last_load(self) -> Load | None:
        """Return the latest load in the commit log, if any."""
        number = self._ledger.last()
        return self._recorded(number) if number else None

    def sales(self) -> DataFrame:
        """Read the curated sales from all completed loads."""
        return read_loaded_sales(self._folder)

    def monthly_revenue(self) -> DataFrame:
        """Return the sales count and gross revenue per month as of the last completed load."""
        latest_df = self._spark.read.parquet(
            self._part("monthly", _get_last_completed_load(self._folder)).path
        )
        return latest_df.selectExpr(
            "month_end", "rows_after AS sales_count", "gross_after AS gross_revenue"
        )

    def history(self) -> DataFrame:
        """Return the monthly deltas and resulting running totals for each completed load."""
        changed_df = _read_completed_loads(self._folder, "monthly").where(
            "rows_added > 0"
        )
        return changed_df.selectExpr("load_number", "* EXCEPT (load_number)")

    def _recorded(self, number: int) -> Load:
        return Load.from_entry(number, self._ledger.read(number))

    def _stopped_load(self) -> Load | None:
        """Return the load that wrote its sales but was never committed, if any."""
        number = self._ledger.last() + 1
        if not self._part("sales", number).exists():
            return None
        return Load.from_entry(number, self._attempts.read(self._attempts.last()))

    def _load(self, load: Load) -> None:
        if (interrupted := self._stopped_load()) is None:
            self._attempts.append(load.as_entry())
        elif interrupted != load:
            raise ValueError(
                f"{interrupted} has stored its sales and must be finished first"
            )
        raw_df = repartition_if_few_splits(
            read_sales_received_between(
                self._spark, self._source, load.start, load.end
            ),
            "row_id",
        )
        curated_df = curate_sales(
            normalize_dates_to_iso(raw_df, self._date_format), self._rates
        )
        stored_df = write_part_if_absent(curated_df, self._part("sales", load.number))

        monthly_df = monthly_totals(stored_df).withColumn("is_new", F.lit(True))
        if load.number > 1:
            prev_df = self._spark.read.schema(_MONTHLY_SCHEMA).parquet(
                self._part("monthly", load.number - 1).path
            )
            monthly_df = monthly_df.union(
                prev_df.selectExpr("month_end", "rows_after", "gross_after", "false")
            )
        updated_df = monthly_df.groupBy("month_end").agg(
            F.expr("sum(if(is_new, sales_count, 0)) AS rows_added"),
            money_sum("if(is_new, gross_revenue, 0)").alias("gross_added"),
            F.expr("sum(sales_count) AS rows_after"),
            money_sum("gross_revenue").alias("gross_after"),
        )
        write_part_if_absent(updated_df, self._part("monthly", load.number))

        self._ledger.write(load.number, load.as_entry())
        log.info("load %d is complete", load.number)

    def _part(self, table: str, number: int) -> Folder:
        return self._folder / table / f"load_number={number}"


def _ledger(folder: Folder) -> CommitLog:
    return CommitLog(folder / "ledger", "load")


def _get_last_completed_load(folder: Folder) -> int:
    if not (number := _ledger(folder).last()):
        raise FileNotFoundError(f"no load into {folder.path} is complete yet")
    return number


def _read_completed_loads(folder: Folder, table: str) -> DataFrame:
    paths = [
        (folder / table / f"load_number={i + 1}").path
        for i in range(_get_last_completed_load(folder))
    ]
    return folder.spark.read.option("basePath", (folder / table).path).parquet(*paths)


def _validate_next_load(load: Load, last: Load | None) -> None:
    """Raise ``ValueError`` if the load would leave a gap after the last completed load or overlap an earlier one."""
    if last is None:
        is_contiguous = load.number == 1 and load.start is None
    else:
        is_contiguous = (
            load.number == last.number + 1
            and last.end is not None
            and load.start == last.end
        )
    if not is_contiguous or (load.start and load.end and load.end <= load.start):
        raise ValueError(f"{load} doesn't continue from {last or 'an empty ledger'}")
