"""Streaming ingestion of CSV deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from balcao.operators.csv_records import (
    JUDGED,
    RECORD_KEY,
    CsvDelivery,
    accepted_sales,
    count_copies,
    delivery_log,
    quarantined,
    with_own_date_formats,
)
from balcao.operators.enrichment import curate_sales
from balcao.operators.skew import join_lookup
from balcao.schema import FRAGMENT_FLAG, SALES_CSV_FILES, SALES_CSV_LINES
from balcao.sources.bucketed_table import BucketedTable
from balcao.sources.csv_deliveries import (
    lines_to_records,
    split_file_contents,
    read_lines,
)
from balcao.sources.folders import checkpoint
from balcao.sources.tables import read_partitions, write_part_if_absent
from balcao.streaming.base import PricingStream, StreamJob

_BYTES_PER_FILE = 64


class CsvIngestStream(StreamJob):
    """Validates incoming CSV records, partitions them by outcome in ``output/records``, and maintains a per-file log.

    Each micro-batch writes its ``batch`` partition exactly once, even if replayed. A file may arrive whole or in parts,
    in any order. A line seen in an earlier batch is not reloaded, but is kept as ``repeated`` in case it differs.
    Records that arrive before their header are rejected, then revalidated once the header arrives.
    """

    schema = SALES_CSV_LINES
    optional = FRAGMENT_FLAG

    @property
    def _log(self) -> BucketedTable:
        return BucketedTable(self.folder / "log", ["file_id"])

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"ingest": stream_df.writeStream.foreachBatch(self._load)}

    def result(self) -> DataFrame:
        return self._log.read().drop("batches")

    def sales(self) -> DataFrame:
        """Return the accepted records from all batches as typed sales."""
        return accepted_sales(self._records())

    def quarantine(self) -> DataFrame:
        """Return the records that are still rejected, with their rejection reason and raw text."""
        resolved_rejections = (
            self._log.read()
            .where("has_header")
            .selectExpr("file_id", "'no_header' AS reason")
        )
        rejected_df = quarantined(self._records())
        return rejected_df.join(
            resolved_rejections, ["file_id", "reason"], "left_anti"
        ).select(*rejected_df.columns)

    def _records(self, *batch_ids: int) -> DataFrame:
        folder = self.folder / "records"
        return read_partitions(
            folder,
            [folder / f"batch={batch_id}" for batch_id in batch_ids] or [folder],
            JUDGED,
        )

    def _load(self, lines: DataFrame, batch_id: int) -> None:
        earlier_df = self._earlier_records(lines, batch_id) if batch_id > 0 else None
        classified_df = (
            CsvDelivery(lines).judged()
            if earlier_df is None
            else _classify_with_earlier_records(lines, earlier_df)
        )
        stored_df = write_part_if_absent(
            classified_df,
            self.folder / "records" / f"batch={batch_id}",
            partition_by="outcome",
        )
        batch_df = stored_df.withColumn("batch", F.lit(batch_id))
        if earlier_df is None:
            log_entries = delivery_log(
                batch_df, F.expr("collect_set(batch) AS batches")
            )
        else:
            by_line = batch_df.unionByName(earlier_df).groupBy(*RECORD_KEY)
            latest_outcome = F.expr(
                "max_by(outcome, if(outcome = 'repeated', NULL, batch)) AS outcome"
            )
            latest_df = by_line.agg(
                latest_outcome,
                F.expr("sum(copies) AS copies"),
                F.expr("collect_set(batch) AS batches"),
            )
            log_entries = delivery_log(
                latest_df,
                F.expr("array_distinct(flatten(collect_set(batches))) AS batches"),
            )
        self._log.upsert(log_entries)

    def _earlier_records(self, lines: DataFrame, batch_id: int) -> DataFrame | None:
        """Return the previously stored records for this batch's files, or ``None`` if there are none.

        Only the batch partitions that the log lists for those files are read.
        """
        file_ids = checkpoint(lines.select("file_id").distinct())
        log_entries = checkpoint(
            self._log.read_around(file_ids).join(file_ids, "file_id")
        )
        logged_batches = log_entries.selectExpr("explode(batches)").distinct().collect()
        earlier_batch_ids = [
            logged_id for (logged_id,) in logged_batches if logged_id < batch_id
        ]  # On replay, the log may list this batch too.
        if not earlier_batch_ids:
            return None
        lookup_bytes = log_entries.count() * _BYTES_PER_FILE
        stored_df = self._records(*earlier_batch_ids)
        logged_file_ids = log_entries.select("file_id")
        return join_lookup(
            stored_df,
            logged_file_ids,
            ["file_id"],
            lookup_bytes=lookup_bytes,
            spread_by=["line_no"],
            how="left_semi",
        )


class CsvFileStream(CsvIngestStream):
    """A ``CsvIngestStream`` that reads raw CSV files from a landing folder instead of tables of CSV records."""

    def read(self, reader: DataStreamReader, path: str) -> DataFrame:
        return read_lines(reader, path)

    def _load(self, lines: DataFrame, batch_id: int) -> None:
        super()._load(lines_to_records(lines), batch_id)


class DatedDeliveryStream(PricingStream):
    """Curates whole CSV files as they land, parsing each file's dates with the ``date_format`` its sender declares.

    A missing format, or any other than ``dd/MM/yyyy`` and ``MM/dd/yyyy``, means ISO dates; formats are never inferred.
    Each micro-batch adds one partition to ``output/sales`` and one to ``output/records``, which also holds the
    quarantined records. Replays are idempotent.
    """

    schema = SALES_CSV_FILES

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"deliveries": stream_df.writeStream.foreachBatch(self._load)}

    def result(self) -> DataFrame:
        return self.spark.read.parquet((self.folder / "sales").path).drop("batch")

    def quarantine(self) -> DataFrame:
        """Return the rejected records, with their rejection reason and raw text."""
        return quarantined(
            self.spark.read.schema(JUDGED).parquet((self.folder / "records").path)
        )

    def _load(self, files: DataFrame, batch_id: int) -> None:
        classified_df = CsvDelivery(split_file_contents(files), copies=None).judged()
        stored_df = write_part_if_absent(
            classified_df,
            self.folder / "records" / f"batch={batch_id}",
            partition_by="outcome",
        )
        sales = with_own_date_formats(accepted_sales(stored_df), files)
        write_part_if_absent(
            curate_sales(sales, self.rates), self.folder / "sales" / f"batch={batch_id}"
        )


def _classify_with_earlier_records(
    lines: DataFrame, earlier_df: DataFrame
) -> DataFrame:
    """Classify a micro-batch's lines when some of its files already have records in ``earlier_df``."""
    key_cols = list(RECORD_KEY)
    line_cols = [*RECORD_KEY, "csv_line"]
    counted_lines = count_copies(lines)
    new_lines = checkpoint(counted_lines.join(earlier_df, key_cols, "left_anti"))
    new_headers = new_lines.where("line_no = 0").select("file_id")
    retry_lines = earlier_df.where("reason = 'no_header'").join(
        new_headers, "file_id", "left_semi"
    )
    reloaded_lines = (
        earlier_df.where("line_no = 0 AND outcome != 'repeated'")
        .select(*line_cols)
        .union(retry_lines.select(*line_cols))
    )
    combined_lines = new_lines.unionByName(
        reloaded_lines.withColumn("copies", F.lit(0)), allowMissingColumns=True
    )
    classified_df = CsvDelivery(combined_lines, copies="copies").judged()
    duplicates_df = (
        counted_lines.join(earlier_df, key_cols, "left_semi")
        .drop("is_fragment")
        .withColumn("outcome", F.lit("repeated"))
    )
    return classified_df.unionByName(duplicates_df, allowMissingColumns=True)
