"""Structured Streaming jobs over voyage files as they arrive.

Sources are folders that receive Parquet files of voyage records (or of raw landing lines).
Every job keeps its progress and operator state in a checkpoint folder, so a stopped job
restarts where it left off. Copies of a re-delivered file are dropped by a streaming
de-duplication on ``(source_file, line_no)``. A file or its copy may arrive at any time, however
late, so that state is never dropped: it holds one key per line ever seen, on disk in RocksDB.

Sinks are idempotent per micro-batch: a batch writes only its own ``epoch=<id>`` partition, by
overwriting it, so a batch replayed after a failure replaces its own output instead of adding
to it. Aggregations run in update mode; the final value of a key is its row from the latest
epoch that touched it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from voyagemart.functions.kpi import is_finite
from voyagemart.operators.legs import attach_legs, judged_positions, usable_positions
from voyagemart.operators.positions import reporting_spans, silences, single_reports
from voyagemart.operators.ordering import bounded_broadcast
from voyagemart.operators.star import attach_month_id, with_kpis
from voyagemart.plans.incremental import new_months
from voyagemart.session import RECOMMENDED_CONF
from voyagemart.sources import landing

VOYAGE_SCHEMA = (
    "source_file string, line_no bigint, batch_id bigint, batch_date date, ship_id string, ship_type string, "
    "route_id string, month string, distance double, fuel_type string, fuel_consumption double, "
    "CO2_emissions double, weather_conditions string, engine_efficiency double"
)
LANDING_SCHEMA = "file_name string, batch_id bigint, line_no bigint, line string"
POSITION_SCHEMA = "report_id bigint, ship_id string, reported_at timestamp, latitude double, longitude double, speed_knots double"
MONTH_SCHEMA = "month string, month_id int, month_num int"

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files arriving in ``folder``, which may be a pattern of paths; a matching path can
    be a file or a folder of part files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def drop_redelivered(voyages: DataFrame) -> DataFrame:
    """Pass each (source_file, line_no) once, whenever it arrives."""
    return voyages.dropDuplicates(["source_file", "line_no"])


class EpochTable:
    """A Parquet table written one micro-batch at a time, as partition ``epoch=<id>``."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema

    def write(self, df: DataFrame, epoch: int) -> None:
        (
            df.withColumn("epoch", F.lit(epoch).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("epoch")
            .parquet(self.path)
        )

    def read(self) -> DataFrame:
        try:
            return self.spark.read.schema(f"{self.schema}, epoch bigint").parquet(self.path)
        except AnalysisException:
            return self.spark.createDataFrame([], f"{self.schema}, epoch bigint")

    def read_before(self, epoch: int) -> DataFrame:
        return self.read().where(F.col("epoch") < epoch).drop("epoch")

    def rows(self) -> DataFrame:
        return self.read().drop("epoch")

    def latest(self, keys: Sequence[str]) -> DataFrame:
        """The row of each key from the latest epoch that wrote it."""
        t = self.read()
        values = [c for c in t.columns if c not in (*keys, "epoch")]
        last = t.groupBy(*keys).agg(F.max_by(F.struct(*values), "epoch").alias("_v"))
        return last.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def run_until_caught_up(spark: SparkSession, writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint``."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, RECOMMENDED_CONF[STATE_STORE])
    try:
        writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    finally:
        spark.conf.set(STATE_STORE, before)


def _per_batch(fn: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    def run(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            fn(batch, epoch)
        finally:
            batch.unpersist()

    return run


def dedup_redelivered(voyages: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Write each voyage line once to ``sink``; returns the sink's rows."""
    spark = voyages.sparkSession
    out = drop_redelivered(voyages)
    table = EpochTable(spark, sink, VOYAGE_SCHEMA)
    run_until_caught_up(spark, out.writeStream.foreachBatch(_per_batch(lambda b, e: table.write(b, e))), checkpoint)
    return table.rows()


def grade_alerts(voyages: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Alert once per line graded C on both KPIs with both KPIs finite; returns all alerts."""
    spark = voyages.sparkSession
    k = with_kpis(drop_redelivered(voyages))
    alerts = k.where(
        (F.col("eff_grade") == "C") & (F.col("co2_grade") == "C") & is_finite("fuel_per_nm") & is_finite("co2_per_nm")
    ).select("source_file", "line_no", "ship_id", "batch_date", "fuel_per_nm", "co2_per_nm")
    table = EpochTable(
        spark, sink,
        "source_file string, line_no bigint, ship_id string, batch_date date, fuel_per_nm double, co2_per_nm double",
    )
    run_until_caught_up(spark, alerts.writeStream.foreachBatch(_per_batch(lambda b, e: table.write(b, e))), checkpoint)
    return table.rows()


def daily_emissions(voyages: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Per delivery day: voyages, total fuel and total CO2, kept up to date as files arrive."""
    spark = voyages.sparkSession
    v = drop_redelivered(voyages).withColumns(
        {c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in ("fuel_consumption", "CO2_emissions")}
    )
    per_day = v.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("voyages"),
        F.sum("fuel_consumption").alias("total_fuel"),
        F.sum("CO2_emissions").alias("total_co2"),
    )
    table = EpochTable(spark, sink, "batch_date date, voyages bigint, total_fuel double, total_co2 double")
    writer = per_day.writeStream.outputMode("update").foreachBatch(_per_batch(lambda b, e: table.write(b, e)))
    run_until_caught_up(spark, writer, checkpoint)
    return table.latest(["batch_date"])


def ship_totals(voyages: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Per non-null ship: voyages, total distance and total CO2, kept in streaming state."""
    spark = voyages.sparkSession
    v = drop_redelivered(voyages).where(F.col("ship_id").isNotNull()).withColumns(
        {c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in ("distance", "CO2_emissions")}
    )
    totals = v.groupBy("ship_id").agg(
        F.count(F.lit(1)).alias("voyages"),
        F.sum("distance").alias("total_distance"),
        F.sum("CO2_emissions").alias("total_co2"),
    )
    table = EpochTable(spark, sink, "ship_id string, voyages bigint, total_distance double, total_co2 double")
    writer = totals.writeStream.outputMode("update").foreachBatch(_per_batch(lambda b, e: table.write(b, e)))
    run_until_caught_up(spark, writer, checkpoint)
    return table.latest(["ship_id"])


FACT_STREAM_SCHEMA = (
    "source_file string, line_no bigint, ship_id string, route_id string, month_id int, distance double, "
    "fuel_consumption double, CO2_emissions double, weather_conditions string, engine_efficiency double, "
    "fuel_per_nm double, co2_per_nm double, eff_grade string, co2_grade string"
)


def fact_ingest(voyages: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Append graded fact rows once per line, numbering months by first appearance across the
    stream; returns the fact rows.

    Each micro-batch numbers its new months after those of earlier epochs, so replaying a batch
    gives the same ids. Files must arrive in file order for ids to follow file order.
    """
    spark = voyages.sparkSession
    months = EpochTable(spark, f"{sink}/month_dimension", MONTH_SCHEMA)
    facts = EpochTable(spark, f"{sink}/fuel_fact", FACT_STREAM_SCHEMA)
    columns = [c.split()[0] for c in FACT_STREAM_SCHEMA.split(", ")]

    def load(batch: DataFrame, epoch: int) -> None:
        stored = months.read_before(epoch)
        fresh = new_months(batch, stored)
        months.write(fresh, epoch)
        lookup = bounded_broadcast(stored.unionByName(fresh))
        graded = attach_month_id(with_kpis(batch), lookup, stored=True)
        facts.write(graded.select(*columns), epoch)

    out = drop_redelivered(voyages)
    run_until_caught_up(spark, out.writeStream.foreachBatch(_per_batch(load)), checkpoint)
    return facts.rows()


LANDING_ROWS_SCHEMA = (
    "file_name string, line_no bigint, ship_id string, ship_type string, route_id string, month string, "
    "distance double, fuel_type string, fuel_consumption double, CO2_emissions double, "
    "weather_conditions string, engine_efficiency double"
)


def landing_ingest(lines: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Parse whole landing files as they arrive; accepted rows and quarantined files go to their
    own tables, and a file seen in an earlier batch is skipped. Returns the accepted rows."""
    spark = lines.sparkSession
    accepted = EpochTable(spark, f"{sink}/voyage_rows", LANDING_ROWS_SCHEMA)
    quarantine = EpochTable(spark, f"{sink}/quarantine", landing.QUARANTINE_SCHEMA)
    seen = EpochTable(spark, f"{sink}/processed_files", "file_name string")

    def load(batch: DataFrame, epoch: int) -> None:
        earlier = seen.read_before(epoch)
        fresh = batch.dropDuplicates(["file_name", "line_no"]).join(earlier, "file_name", "left_anti").persist()
        try:
            parsed = landing.parse_lines(fresh)
            accepted.write(landing.accepted_rows(parsed), epoch)
            quarantine.write(landing.rejected_files(parsed), epoch)
            seen.write(fresh.select("file_name").distinct(), epoch)
        finally:
            fresh.unpersist()

    run_until_caught_up(spark, lines.writeStream.foreachBatch(_per_batch(load)), checkpoint)
    return accepted.rows()


def quarantined(spark: SparkSession, sink: str) -> DataFrame:
    """Files the streaming landing ingest rejected, with their reasons."""
    return EpochTable(spark, f"{sink}/quarantine", landing.QUARANTINE_SCHEMA).rows()


STORED_POSITION_SCHEMA = (
    "report_id bigint, ship_id string, leg_id bigint, route_id string, reported_at timestamp, latitude double, longitude double, speed_knots double"
)


def position_ingest(reports: DataFrame, ships: DataFrame, legs: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Store each usable position report of a known ship once, with the leg and route it was sent
    on, and the others with the reason why not; returns all usable ones."""
    accepted = EpochTable(reports.sparkSession, f"{sink}/positions", STORED_POSITION_SCHEMA)
    rejected = EpochTable(reports.sparkSession, f"{sink}/rejected", f"{POSITION_SCHEMA}, reason string")
    columns = [x.split()[0] for x in accepted.schema.split(", ")]

    def store(batch: DataFrame, epoch: int) -> None:
        judged = judged_positions(batch, ships)
        accepted.write(attach_legs(judged.where("reason IS NULL"), legs).select(columns), epoch)
        rejected.write(judged.where("reason IS NOT NULL"), epoch)

    writer = reports.dropDuplicates(["report_id"]).writeStream.foreachBatch(_per_batch(store))
    run_until_caught_up(reports.sparkSession, writer, checkpoint)
    return accepted.rows()


def rejected_positions(spark: SparkSession, sink: str) -> DataFrame:
    """Position reports that the ingest could not use, with their reasons."""
    return EpochTable(spark, f"{sink}/rejected", f"{POSITION_SCHEMA}, reason string").rows()


SEGMENT_SCHEMA = "ship_id string, first_at timestamp, last_at timestamp, report_id bigint, latitude double, longitude double"
ALERT_SCHEMA = "ship_id string, silent_from timestamp, latitude double, longitude double, event string"


def silent_ships(reports: DataFrame, ships: DataFrame, sink: str, checkpoint: str, hours: int = 48) -> DataFrame:
    """Watch for ships that send no report for more than ``hours``; returns all silences so far.

    Each micro-batch merges its reports into the stored spans of regular reporting, whatever their
    order, and compares the silences between and after the spans with those known before. New ones are
    raised as alerts while the ship is still silent, and those that a late report disproves are
    withdrawn. A repeated micro-batch starts from the same spans and replaces its own alerts.
    """
    spark = reports.sparkSession
    spans = EpochTable(spark, f"{sink}/spans", SEGMENT_SCHEMA)
    alerts = EpochTable(spark, f"{sink}/alerts", ALERT_SCHEMA)

    def watch(batch: DataFrame, epoch: int) -> None:
        before = spans.read().where(F.col("epoch") == epoch - 1).drop("epoch")
        spans.write(reporting_spans(before.unionByName(single_reports(usable_positions(batch, ships))), hours), epoch)
        known = silences(before, hours).select("ship_id", "silent_from", F.lit(True).alias("known"))
        now = silences(spans.read().where(F.col("epoch") == epoch).drop("epoch"), hours).withColumn("now", F.lit(True))
        event = F.when(F.col("known").isNull(), "raised").when(F.col("now").isNull(), "withdrawn")
        changed = now.join(known, ["ship_id", "silent_from"], "full").withColumn("event", event).where("event IS NOT NULL")
        alerts.write(changed.select([x.split()[0] for x in ALERT_SCHEMA.split(", ")]), epoch)

    run_until_caught_up(spark, reports.writeStream.foreachBatch(_per_batch(watch)), checkpoint)
    stored = spans.read()
    return silences(stored.where(F.col("epoch") == (stored.agg(F.max("epoch")).first()[0] or 0)).drop("epoch"), hours)


def silence_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """Alerts in the order of the micro-batches (``epoch``) that raised or withdrew them."""
    return EpochTable(spark, f"{sink}/alerts", ALERT_SCHEMA).read()
