"""The delivery gate: check every table of an OE delivery, report, publish.

A delivery is one operating entity's set of tables. The job

1. routes every table name to its entity and rejects the delivery before any
   write when a name is unroutable;
2. types each table by naming convention and checks its conformance to the
   entity schema, all before the first publication write;
3. checks all tables with their suites in one job that appends the
   violations to the error log under each table's submission key (a passing
   table has none) and counts input and violation rows in the same scan;
4. appends one submission row per failing table, never twice;
5. publishes according to the mode: ``reject_dataset`` publishes every table
   only when all passed, ``report_only`` publishes every non-empty table, and
   ``skip_row`` publishes only rows that break no rule and quarantines the rest.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablegate.operators.codes import CodeContext
from tablegate.operators.normalize import normalize
from tablegate.operators.validate import (
    VIOLATION_SCHEMA,
    compile_rules,
    flag_rows,
    run_checks,
    unusable_rows,
    usable_violations,
)
from tablegate.plans import catalog
from tablegate.sources import files, ledger

# Organisation ids of the operating entities; any other OE gets -1.
ORGANIZATION_IDS = {"fr": 1, "de": 2, "at": 4, "es": 5, "it": 6}
FUNCTIONAL_AREA_ID = 1
ZONES = ("dq_passed", "clean")

REJECT_DATASET = "reject_dataset"
REPORT_ONLY = "report_only"
SKIP_ROW = "skip_row"
MODES = (REJECT_DATASET, REPORT_ONLY, SKIP_ROW)


class UnsafeTimeZone(ValueError):
    """The session's time zone would shift some delivered timestamps."""


class UnroutableTable(ValueError):
    """A delivered table name matches no entity route."""


class DeliveryRejected(RuntimeError):
    """At least one table failed its checks; nothing was published."""


# --- OE, periods and submission keys ------------------------------------------


def oe_from_path(path: Column) -> Column:
    """First ``raw_parquet/xx/`` segment with two lower-case letters, else NULL."""
    found = F.regexp_extract(path, r"raw_parquet/([a-z]{2})/", 1)
    return F.when(found != "", found)


def organization_id(oe: Column) -> Column:
    out = F.lit(-1)
    for code, ident in reversed(list(ORGANIZATION_IDS.items())):
        out = F.when(oe == code, F.lit(ident)).otherwise(out)
    return out.cast("int")


def resolve_oe(manifest: DataFrame, path_column: str = "path") -> DataFrame:
    oe = oe_from_path(F.col(path_column))
    return manifest.withColumn("oe", oe).withColumn("organization_id", organization_id(F.col("oe")))


def organization_id_of(oe: str) -> int:
    return ORGANIZATION_IDS.get(oe, -1)


def reporting_period(run_date, months_back: int = 1) -> Column:
    """First day of the month ``months_back`` months before the run date."""
    return F.add_months(F.trunc(F.lit(str(run_date)).cast("date"), "MM"), -months_back)


def submission_key(oe: Column, source: Column, period: Column) -> Column:
    """MD5 of ``oe~source~period``, the period spelled like ``Sun Dec 01 00:00:00 UTC 2024``."""
    period_text = F.date_format(period, "EEE MMM dd HH:mm:ss 'UTC' yyyy")
    return F.md5(F.concat_ws("~", oe, source, period_text))


def submission_rows(counts: DataFrame, oe: str, run_date, clock=None, months_back: int = 1) -> DataFrame:
    """Submission records from (source, num_rows) rows."""
    period = reporting_period(run_date, months_back)
    load_ts = F.current_timestamp() if clock is None else F.lit(clock).cast("timestamp")
    return counts.select(
        submission_key(F.lit(oe), F.col("source"), period).alias("hk"),
        F.lit(oe).alias("oe_short_name"),
        F.lit(organization_id_of(oe)).cast("int").alias("organization_id"),
        F.lit(FUNCTIONAL_AREA_ID).cast("int").alias("functional_area_id"),
        F.col("source"),
        load_ts.alias("load_timestamp"),
        F.col("num_rows").cast("long"),
        period.alias("reporting_period"),
    )


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(source, num_rows) per table: one small aggregate per table, unioned."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("num_rows")).select(F.lit(name).alias("source"), "num_rows")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def submission_info(tables: Mapping[str, DataFrame], oe: str, run_date, clock=None) -> DataFrame:
    return submission_rows(table_counts(tables), oe, run_date, clock)


def validate_manifest(manifest: DataFrame) -> DataFrame:
    """Accept or reject each delivery of a file manifest before reading tables."""
    routed = resolve_oe(catalog.route_entities(manifest))
    return (
        routed.groupBy("delivery_id")
        .agg(
            F.count(F.lit(1)).alias("file_count"),
            F.count_if(F.col("canonical").isNull()).alias("unroutable_files"),
            F.count_if(F.col("oe").isNull()).alias("_no_oe"),
            F.min("oe").alias("_min_oe"),
            F.max("oe").alias("_max_oe"),
        )
        .select(
            "delivery_id",
            "file_count",
            "unroutable_files",
            F.when((F.col("_no_oe") == 0) & (F.col("_min_oe") == F.col("_max_oe")), F.col("_min_oe")).alias("oe"),
        )
        .withColumn("accepted", (F.col("unroutable_files") == 0) & F.col("oe").isNotNull())
    )


# --- the job -----------------------------------------------------------------------


@dataclass
class TableResult:
    table_name: str
    canonical: str
    row_count: int = 0
    violation_count: int = 0
    accepted_rows: int | None = None
    published: bool = False
    hk: str | None = None

    @property
    def passed(self) -> bool:
        return self.violation_count == 0


@dataclass
class DeliveryOutcome:
    spark: SparkSession
    results: list[TableResult]
    status: str
    run_folder: str

    def verdicts(self) -> DataFrame:
        schema = "table_name string, row_count bigint, violation_count bigint, passed boolean, published boolean"
        rows = [(r.table_name, r.row_count, r.violation_count, r.passed, r.published) for r in self.results]
        return self.spark.createDataFrame(rows, schema)

    def row_split(self) -> DataFrame:
        schema = "table_name string, row_count bigint, accepted_rows bigint, rejected_rows bigint"
        rows = [
            (r.table_name, r.row_count, r.accepted_rows, r.row_count - (r.accepted_rows or 0))
            for r in self.results
        ]
        return self.spark.createDataFrame(rows, schema)


def publication_path(root: str, zone: str, oe: str, canonical: str, stamp: str, table: str) -> str:
    return f"{root}{zone}/{oe}/{canonical}/{stamp}-{table}/"


@dataclass
class DeliveryJob:
    """One run of the gate over an OE delivery.

    ``tables`` maps delivered names to DataFrames read with their files'
    schemas. ``lake_root`` receives publications, ``ledger_root`` the
    error log and submissions, ``work_root`` the run's staged results.
    """

    tables: Mapping[str, DataFrame]
    codes: CodeContext
    oe: str
    run_date: dt.date | str
    lake_root: str
    ledger_root: str
    work_root: str
    mode: str = REJECT_DATASET
    stamp: str | None = None
    clock: dt.datetime | None = None
    publish_mode: str = files.OVERWRITE
    parallel_tables: int = 4
    _results: list[TableResult] = field(default_factory=list, init=False)
    _typed: dict = field(default_factory=dict, init=False)
    _row_schemas: dict = field(default_factory=dict, init=False)
    _errors_logged: bool = field(default=False, init=False)

    def __post_init__(self):
        if self.mode not in MODES:
            raise ValueError(f"unknown mode {self.mode!r}; use one of {MODES}")
        self.stamp = self.stamp or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S")

    @property
    def spark(self) -> SparkSession:
        return next(iter(self.tables.values())).sparkSession

    @property
    def error_log_path(self) -> str:
        return f"{self.ledger_root}error_log"

    @property
    def submissions_path(self) -> str:
        return f"{self.ledger_root}submissions"

    def _stage(self, kind: str, table: str) -> str:
        return f"{self.work_root}{kind}/{table}"

    # -- steps -----------------------------------------------------------------------
    def route_and_type(self) -> None:
        """Route every name and type every table; no write happens before this.

        The session's time zone must have no clock changes: delivered
        timestamps carry no zone, and an hour that a zone skips would be shifted.
        """
        zone = self.spark.conf.get("spark.sql.session.timeZone")
        if not self.spark.sparkContext._jvm.java.time.ZoneId.of(zone).getRules().isFixedOffset():
            raise UnsafeTimeZone(f"the session's time zone {zone} has clock changes; set spark.sql.session.timeZone to UTC")
        unroutable = [n for n in self.tables if catalog.route_name(n) is None]
        if unroutable:
            raise UnroutableTable(f"no entity accepts the table names {unroutable}")
        for name, raw in self.tables.items():
            canonical = catalog.route_name(name)
            self._typed[name] = (canonical, normalize(raw))
        self._results = [TableResult(n, c) for n, (c, _) in self._typed.items()]

    def check(self) -> None:
        """Validate every table, even after one fails, and log its violations.

        All tables are checked by one job that appends their violations to the
        error log while counting rows. Skip-row runs stage each table's rows
        too, so their tables (of different schemas) run as concurrent jobs and
        their violations are staged until :meth:`report`.
        """
        if not self._results:
            self.route_and_type()
        if self.mode != SKIP_ROW:
            self._check_all()
            return
        with ThreadPoolExecutor(max_workers=self.parallel_tables) as pool:
            list(pool.map(self._check_rows, self._results))

    def _violations_path(self) -> str:
        return f"{self.work_root}violations"

    def _staged_violations(self) -> DataFrame:
        schema = T.StructType([*VIOLATION_SCHEMA.fields, T.StructField("table_name", T.StringType())])
        if files.target_state(self.spark, self._violations_path()) == "absent":
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self._violations_path())

    def _submission_keys(self) -> dict[str, str]:
        """Each table's submission key; it depends only on OE, table and period."""
        names = self.spark.createDataFrame([(r.table_name, 0) for r in self._results], "source string, num_rows bigint")
        rows = submission_rows(names, self.oe, self.run_date, self.clock).select("source", "hk").collect()
        return {r["source"]: r["hk"] for r in rows}

    def _check_all(self) -> None:
        """One job: validate every table and append its violations to the error log.

        A passing table has no violations, so the log receives exactly the
        failing tables' rows, tagged with their submission keys. Input rows
        and violation rows are counted by observations in the same scan.
        """
        keys = self._submission_keys()
        parts, inputs, outputs = [], {}, {}
        for i, res in enumerate(self._results):
            res.hk = keys[res.table_name]
            canonical, typed = self._typed[res.table_name]
            entity = catalog.ENTITIES[canonical]
            plan = compile_rules(typed, entity.rules, entity.identifier, self.codes)
            if plan.usable:
                inputs[res.table_name] = Observation(f"rows_{i}_{uuid.uuid4().hex}")
                observed = typed.observe(inputs[res.table_name], F.count(F.lit(1)).alias("n"))
                plan = compile_rules(observed, entity.rules, entity.identifier, self.codes)
            else:
                res.row_count = typed.count()
            v = usable_violations(plan)
            if plan.unusable:
                v = v.unionByName(unusable_rows(self.spark, plan.unusable, self.codes))
            outputs[res.table_name] = Observation(f"violations_{i}_{uuid.uuid4().hex}")
            v = v.observe(outputs[res.table_name], F.count(F.lit(1)).alias("n"))
            parts.append(v.withColumn("hk_submission", F.lit(res.hk)))
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        ledger.append_error_log(union, F.col("hk_submission"), self.error_log_path)
        self._errors_logged = True
        for res in self._results:
            if res.table_name in inputs:
                res.row_count = int(inputs[res.table_name].get["n"])
            res.violation_count = int(outputs[res.table_name].get["n"])

    def _check_rows(self, res: TableResult) -> None:
        """Stage a table's rows by whether they pass, then their violations; both are counted while they are written."""
        canonical, typed = self._typed[res.table_name]
        entity = catalog.ENTITIES[canonical]
        obs = Observation(f"rows_{uuid.uuid4().hex}")
        observed = typed.observe(obs, F.count(F.lit(1)).alias("rows"))
        flagged, _ = flag_rows(observed, entity.rules, entity.identifier, self.codes, "__passes")
        accepted = Observation(f"accepted_{uuid.uuid4().hex}")
        counted = flagged.observe(accepted, F.count_if(F.col("__passes")).alias("n"))
        rows_path = self._stage("rows", res.table_name)
        counted.write.mode("overwrite").partitionBy("__passes").parquet(rows_path)
        res.row_count = int(obs.get["rows"])
        res.accepted_rows = int(accepted.get["n"])
        self._row_schemas[res.table_name] = flagged.schema
        staged = self.spark.read.schema(flagged.schema).parquet(rows_path)
        rejected = staged.where(~F.col("__passes")).drop("__passes")
        found = Observation(f"violations_{uuid.uuid4().hex}")
        violations = run_checks(rejected, entity.rules, entity.identifier, self.codes).observe(found, F.count(F.lit(1)).alias("n"))
        violations.write.mode("overwrite").parquet(f"{self._violations_path()}/table_name={res.table_name}")
        res.violation_count = int(found.get["n"])

    def report(self) -> None:
        """Submission rows for the failing tables, appended once per key.

        Violations are already in the error log, except in skip-row runs,
        whose staged violations are appended here in one write.
        """
        failing = [r for r in self._results if not r.passed]
        if not failing:
            return
        counts = self.spark.createDataFrame(
            [(r.table_name, r.row_count) for r in failing], "source string, num_rows bigint"
        )
        subs = submission_rows(counts, self.oe, self.run_date, self.clock)
        if not self._errors_logged:
            keys = {r["source"]: r["hk"] for r in subs.select("source", "hk").collect()}
            for r in failing:
                r.hk = keys[r.table_name]
            # One small literal map from table to key: bounded by the tables of one delivery.
            hk_of = F.create_map(*[x for r in failing for x in (F.lit(r.table_name), F.lit(r.hk))])
            staged = self._staged_violations().where(F.col("table_name").isin([r.table_name for r in failing]))
            ledger.append_error_log(staged, F.try_element_at(hk_of, F.col("table_name")), self.error_log_path)
        ledger.append_submissions(subs, self.submissions_path)

    def _conform_all(self) -> None:
        for res in self._results:
            canonical, typed = self._typed[res.table_name]
            catalog.conform(typed, canonical, self.oe)

    def publish(self) -> None:
        """Write publications as the mode allows; conformance first."""
        if self.mode == REJECT_DATASET and not all(r.passed for r in self._results):
            return
        self._conform_all()
        for res in self._results:
            canonical, typed = self._typed[res.table_name]
            if self.mode == SKIP_ROW:
                staged = self.spark.read.schema(self._row_schemas[res.table_name]).parquet(
                    self._stage("rows", res.table_name)
                )
                accepted = staged.where(F.col("__passes")).drop("__passes").select(*typed.columns)
                rejected = staged.where(~F.col("__passes")).drop("__passes").select(*typed.columns)
                if res.row_count - (res.accepted_rows or 0) > 0:
                    q = f"{self.lake_root}quarantine/{self.oe}/{canonical}/{self.stamp}-{res.table_name}/"
                    files.save_parquet(rejected, q + "rows/", self.publish_mode)
                    violations = self._staged_violations().where(F.col("table_name") == res.table_name)
                    files.save_parquet(violations.drop("table_name"), q + "violations/", self.publish_mode)
                source, count = accepted, res.accepted_rows
            else:
                source, count = typed, res.row_count
            if not count:
                # Nothing to write; a passed delivery still counts the table as published.
                res.published = self.mode == REJECT_DATASET
                continue
            first = None
            for zone in ZONES:
                path = publication_path(self.lake_root, zone, self.oe, canonical, self.stamp, res.table_name)
                files.save_parquet(source if first is None else self.spark.read.parquet(first), path, self.publish_mode)
                first = first or path
            res.published = True

    def run(self) -> DeliveryOutcome:
        self.route_and_type()
        self.check()
        self.report()
        self.publish()
        failed = self.mode == REJECT_DATASET and not all(r.passed for r in self._results)
        return DeliveryOutcome(self.spark, self._results, "failed" if failed else "succeeded", self.work_root)

    def run_or_raise(self) -> DeliveryOutcome:
        outcome = self.run()
        if outcome.status == "failed":
            bad = [r.table_name for r in outcome.results if not r.passed]
            raise DeliveryRejected(f"tables failed their checks: {bad}")
        return outcome


def split_rows(typed: DataFrame, canonical: str, codes: CodeContext | None, root: str) -> DataFrame:
    """Accept the rows that break no rule; quarantine the rest with their violations.

    One scan flags every row and writes both sets, partitioned by the flag:
    ``rows/__passes=true`` holds the accepted rows and ``rows/__passes=false``
    the quarantined ones, whose violations go to ``quarantine/violations``.
    Rows are judged one by one, never by identifier. Returns the accepted
    rows; when a rule of the suite is unusable, no row is accepted.
    """
    spark = typed.sparkSession
    entity = catalog.ENTITIES[canonical]
    flagged, _ = flag_rows(typed, entity.rules, entity.identifier, codes, "__passes")
    rows_path = root + "rows"
    flagged.write.mode("overwrite").partitionBy("__passes").parquet(rows_path)
    staged = spark.read.schema(flagged.schema).parquet(rows_path)
    rejected = staged.where(~F.col("__passes")).select(*typed.columns)
    violations = run_checks(rejected, entity.rules, entity.identifier, codes)
    violations.write.mode("overwrite").parquet(root + "quarantine/violations")
    return staged.where(F.col("__passes")).select(*typed.columns)


def publish_tables(
    tables: Mapping[str, DataFrame],
    lake_root: str,
    oe: str,
    stamp: str,
    mode: str = files.OVERWRITE,
    report_root: str | None = None,
) -> DataFrame:
    """Publish typed tables of a passed delivery to both zones.

    Every table is routed and conformed before the first write; empty tables
    are skipped. Returns one row per written folder, its path spelled under
    ``report_root`` (the lake's logical name) when one is given.
    """
    spark = next(iter(tables.values())).sparkSession
    routed = {}
    for name, df in tables.items():
        canonical = catalog.route_name(name)
        if canonical is None:
            raise UnroutableTable(name)
        routed[name] = (canonical, catalog.conform(df, canonical, oe))
    written = []
    for name, (canonical, df) in routed.items():
        if df.isEmpty():
            continue
        first = publication_path(lake_root, ZONES[0], oe, canonical, stamp, name)
        obs = Observation(f"published_{name}")
        if files.save_parquet(df.observe(obs, F.count(F.lit(1)).alias("n")), first, mode) == "written":
            n = int(obs.get["n"])
        else:
            n = spark.read.parquet(first).count()
        second = publication_path(lake_root, ZONES[1], oe, canonical, stamp, name)
        files.save_parquet(spark.read.parquet(first), second, mode)
        for zone in ZONES:
            shown = publication_path(report_root or lake_root, zone, oe, canonical, stamp, name)
            written.append((zone, name, canonical, shown, n))
    schema = T.StructType(
        [
            T.StructField("zone", T.StringType()),
            T.StructField("table_name", T.StringType()),
            T.StructField("canonical", T.StringType()),
            T.StructField("path", T.StringType()),
            T.StructField("row_count", T.LongType()),
        ]
    )
    return spark.createDataFrame(written, schema)
