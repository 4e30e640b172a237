"""Erasing patients from the tables of a published run.

An erasure request names a patient id.  Spelling never saves a row: ids match when
they are equal after removing surrounding white space and upper-casing.  From the ids
the erasure follows references down: patients, their visits, the lab results of those
visits.  A published visit holds no patient id, and no pseudonym either if its patient
was unknown, so the visit feed says whose it was.

Each table is first asked which of its rows go.  A table without any is left as it is;
of the others the rows that stay are written once, to a folder beside the table, whose
files then take the place of the table's.  If that fails, the files not yet moved are
kept and the error names their folder.
Running an erasure again finishes one that was interrupted, and otherwise changes
nothing.

The feeds themselves are the caller's: a later run over feeds that still hold the
patients brings them back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.functions.privacy import hash_id
from curata.functions.text import strip_ws
from curata.operators.rules import RULE, any_null
from curata.plans.curation import VISIT_REQUIRED, visits_per_code, visits_per_provider
from curata.plans.runner import AUDIT, CURATED, QUARANTINE
from curata.session import move_files, path_exists, staging_dir
from curata.sinks import tables
from curata.sinks.audit import AuditTrail
from curata.sources import feeds


def folded_id(column: str) -> Column:
    """A patient id as requests match it; null if nothing is left of it."""
    folded = F.upper(strip_ws(column))
    return F.when(folded != "", folded)


def deletion_requests(amendments: DataFrame) -> DataFrame:
    """The patient ids of all DELETE amendments, whatever their date."""
    df = feeds.null_all_tokens(amendments)
    asked = df.filter(F.upper(strip_ws("change_type")) == "DELETE")
    return asked.select(folded_id("patient_id").alias("erased")).filter(F.col("erased").isNotNull()).distinct()


class Erasure:
    """``requests`` has a column ``erased`` of folded ids; ``patients`` and ``visits``
    are the raw feeds that the run under ``output_dir`` curated."""

    def __init__(self, spark: SparkSession, output_dir: str, requests: DataFrame, patients: DataFrame, visits: DataFrame, key: bytes):
        self.spark, self.root, self.key = spark, output_dir, key
        self.requests, self.patients, self.visits = requests, patients, visits
        self.audit = AuditTrail(spark, f"{output_dir}/{AUDIT}")

    def _store_keys(self, folder: str) -> None:
        """What the tables' rows are recognised by, stored so that Spark knows its size."""
        self.requests.write.parquet(f"{folder}/requests")
        self.erased = self.spark.read.parquet(f"{folder}/requests")
        of_erased = lambda df: df.join(self.erased, folded_id("patient_id") == F.col("erased"), "left_semi")

        spelled = feeds.null_all_tokens(self.patients).select("patient_id").distinct()
        of_erased(spelled).select("patient_id", hash_id("patient_id").alias("patient_id_hash")).write.parquet(f"{folder}/people")
        self.people = self.spark.read.parquet(f"{folder}/people")

        # Of rows with an id in common, only one that has all required values can have been published.
        typed = of_erased(feeds.type_visits(self.visits)).filter(F.col("visit_id").isNotNull())
        typed.groupBy("visit_id").agg(F.bool_or(~any_null(typed, VISIT_REQUIRED)).alias("published")).write.parquet(f"{folder}/visits")
        self.of_visits = self.spark.read.parquet(f"{folder}/visits")

    def _rewrite(self, name: str, path: str, table: DataFrame, key: Column | str, gone: DataFrame, *by: str) -> tuple[str, int, int]:
        """Removes the rows of a stored table, partitioned ``by`` some columns, whose ``key`` is the only column of ``gone``."""
        (column,) = gone.columns
        lost = gone.select(F.col(column).alias("_gone"))
        same = (F.col(key) if isinstance(key, str) else key) == F.col("_gone")
        before, removed = table.count(), table.join(lost, same, "left_semi").count()
        if removed:
            store = lambda df, folder: df.write.mode("overwrite").partitionBy(*by).parquet(folder, compression=tables.COMPRESSION)
            with staging_dir(self.spark, "erasure", keep_on_error=True, beside=path) as staged:
                store(table.join(lost, same, "left_anti"), staged)
                store(self.spark.createDataFrame([], table.schema), path)
                move_files(self.spark, staged, path)
            self.audit.append([("ERASURE", name, f"{removed} rows removed")])
        return name, before, before - removed

    def run(self) -> list[tuple[str, int, int]]:
        """Erases, and returns name, rows before and rows after of every table."""
        with staging_dir(self.spark, "erasure") as folder:
            self._store_keys(folder)
            published = self.of_visits.filter("published").select("visit_id")
            visit_ids = self.of_visits.select("visit_id")
            curated = lambda name: f"{self.root}/{CURATED}/{name}"
            rejected = lambda name: f"{self.root}/{QUARANTINE}/{name}_quarantine"

            def of_curated(name: str, key: str, gone: DataFrame) -> tuple[str, int, int]:
                return self._rewrite(name, curated(name), self.spark.read.parquet(curated(name)), key, gone)

            def of_quarantine(name: str, key: Column | str, gone: DataFrame) -> tuple[str, int, int]:
                return self._rewrite(f"{name}_quarantine", rejected(name), tables.read_partitioned(self.spark, rejected(name)), key, gone, RULE)

            # A run without pseudonyms keys its patients by their ids.
            person = "patient_id_hash" if "patient_id_hash" in self.spark.read.parquet(curated("dim_patient")).columns else "patient_id"
            done = [
                of_curated("dim_patient", person, self.people.select(person)),
                *self._derived(curated, lambda: of_curated("fact_visit", "visit_id", published)),
                of_curated("fact_lab", "visit_id", published),
                of_quarantine("patients", folded_id("patient_id"), self.erased),
                of_quarantine("visits", folded_id("patient_id"), self.erased),
                of_quarantine("labs", "visit_id", visit_ids),
            ]
        self._encrypt_again(curated, rejected)
        return done

    def _derived(self, curated: Callable[[str], str], erase_visits: Callable[[], tuple[str, int, int]]) -> list[tuple[str, int, int]]:
        """The visits, then the tables that are made of them."""
        derive = {"dim_provider": lambda df: df.select("provider_id").distinct(), "provider_metrics": visits_per_provider, "diagnosis_metrics": visits_per_code}
        count = lambda name: self.spark.read.parquet(curated(name)).count()
        before = {name: count(name) for name in derive}
        done = [erase_visits()]
        visits = self.spark.read.parquet(curated("fact_visit"))
        for name, make in derive.items():
            make(visits).write.mode("overwrite").parquet(curated(name))
            done.append((name, before[name], count(name)))
        return done

    def _encrypt_again(self, curated: Callable[[str], str], rejected: Callable[[str], str]) -> None:
        """Renews the encrypted copy unless it has as many rows as the tables."""
        path = f"{self.root}/{tables.ENCRYPTED}"
        if not path_exists(self.spark, path):
            return
        names = [r["table_name"] for r in self.spark.read.parquet(path + tables.SCHEMA_SUFFIX).select("table_name").collect()]
        of_quarantine = lambda name: tables.read_partitioned(self.spark, rejected(name.removesuffix("_quarantine")))
        stored = {n: of_quarantine(n) if n.endswith("_quarantine") else self.spark.read.parquet(curated(n)) for n in names}
        held = tables.encrypted_rows(self.spark, path)
        if any(held.get(n, 0) != df.count() for n, df in stored.items()):
            tables.encrypt_tables(self.spark, stored, self.root, self.key)
