"""Curated tables that take in new feed rows without curating the history again.

A new row can change old verdicts: a late copy turns a published visit into a duplicate,
a late visit releases its lab results, a late patient gives visits their pseudonym.  So an
update first finds what the new rows touch: the patients among them, the visits that they,
their patients or their lab results name, and the patients of those visits.  All rows of
these keys, old and new, go through the usual checks; no other verdict can change.

Every update is stored as one generation: the rows that hold for the touched keys now, and
the keys themselves.  A table's rows are those of all generations whose key no later one
has touched, so an update writes as much as it changes, however long the history is.  A
generation counts once it is in the ledger; one that was interrupted is written anew.
:meth:`IncrementalCuration.compact` folds all generations into one.

Options and diagnosis codes must stay the same over the updates of one store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curata.functions.privacy import hash_id
from curata.plans.curation import Curation, CurationOptions, visits_per_code, visits_per_provider
from curata.plans.runner import AUDIT, stage_audited
from curata.session import path_exists, staging_dir
from curata.sinks.audit import AuditTrail
from curata.sinks.tables import COMPRESSION
from curata.sources import feeds

GENERATION = "generation"
PATIENTS, VISITS = "patients", "visits"
#: By whose keys the rows of a table are replaced; all other tables are replaced whole.
REPLACED_BY = {
    "dim_patient": PATIENTS, "patients_quarantine": PATIENTS,
    "fact_visit": VISITS, "fact_lab": VISITS, "visits_quarantine": VISITS, "labs_quarantine": VISITS,
}
DERIVED = {"dim_provider": lambda visits: visits.select("provider_id").distinct(), "provider_metrics": visits_per_provider, "diagnosis_metrics": visits_per_code}
TABLES = ("dim_patient", "dim_provider", "dim_icd", "fact_visit", "fact_lab", "provider_metrics", "diagnosis_metrics", "patients_quarantine", "visits_quarantine", "labs_quarantine")


def _ids(df: DataFrame, column: str, name: str = "key") -> DataFrame:
    known = feeds.null_all_tokens(df.select(column)).filter(F.col(column).isNotNull())
    return known.select(F.col(column).alias(name)).distinct()


def count_changes(old: DataFrame, new: DataFrame) -> tuple[int, int]:
    """How many rows only ``old`` and only ``new`` hold, copies counted and null equal to
    null.  Rows are compared by 128 bits of hashes, so that no whole row is shuffled."""
    # A hash skips nulls, so which columns are null is hashed too.
    values = [*old.columns, *[F.col(c).isNull() for c in old.columns]]
    hashes = [F.xxhash64(F.lit(seed), *values).alias(f"h{seed}") for seed in (1, 2)]
    both = old.select(*hashes, F.lit(-1).alias("n")).unionByName(new.select(*hashes, F.lit(1).alias("n")))
    changed = both.groupBy("h1", "h2").agg(F.sum("n").alias("n"))
    count = lambda n: F.coalesce(F.sum(F.greatest(n, F.lit(0))), F.lit(0))
    return tuple(changed.select(count(-F.col("n")), count(F.col("n"))).first())


class IncrementalCuration:
    def __init__(self, spark: SparkSession, root: str, options: CurationOptions | None = None):
        self.spark, self.root, self.options = spark, root.rstrip("/"), options or CurationOptions()
        self.audit_path = f"{self.root}/{AUDIT}"

    # --------------------------------------------------------------- storage
    def _span(self, generation: int | None = None) -> tuple[int, int]:
        """First and last generation that make up the tables, as of ``generation``."""
        path = f"{self.root}/ledger"
        if not path_exists(self.spark, path):
            return 0, 0
        ledger = self.spark.read.schema("base INT, generation INT").parquet(path)
        last = (ledger if generation is None else ledger.filter(F.col(GENERATION) <= generation)).orderBy(F.desc(GENERATION)).first()
        return (last["base"], last[GENERATION]) if last else (0, 0)

    def _commit(self, base: int, generation: int) -> None:
        self.spark.createDataFrame([(base, generation)], "base INT, generation INT").write.mode("append").parquet(f"{self.root}/ledger")

    def _write(self, df: DataFrame, name: str, generation: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/{name}/{GENERATION}={generation}", compression=COMPRESSION)

    def _touched(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/touched/{REPLACED_BY[name]}").withColumnRenamed(GENERATION, "_since")

    def _key(self, name: str) -> Column:
        """What :meth:`_touched` calls the key of a row; patients go by their pseudonym."""
        if REPLACED_BY[name] == VISITS:
            return F.col("visit_id")
        return F.col("patient_id_hash") if name == "dim_patient" and self.options.hash_ids else hash_id("patient_id")

    def _rows(self, name: str, base: int, last: int) -> DataFrame:
        rows = self.spark.read.parquet(f"{self.root}/{name}")
        if name not in REPLACED_BY:
            return rows.filter(F.col(GENERATION) == last).drop(GENERATION)
        later = self._touched(name).filter((F.col("_since") > base) & (F.col("_since") <= last))
        later = later.groupBy("key").agg(F.max("_since").alias("_since"))
        rows = rows.filter(F.col(GENERATION).between(base, last)).join(later, self._key(name) == F.col("key"), "left")
        return rows.filter(F.col("_since").isNull() | (F.col(GENERATION) >= F.col("_since"))).drop("key", "_since", GENERATION)

    def table(self, name: str, generation: int | None = None) -> DataFrame:
        """A stored table, now or as it was after an earlier generation."""
        return self._rows(name, *self._span(generation))

    # --------------------------------------------------------------- updates
    def update(self, arrived: Sequence[DataFrame], known: Sequence[DataFrame], icd: DataFrame) -> int:
        """Takes in the ``arrived`` raw rows (patients, visits, labs); ``known`` are the raw
        rows of all earlier updates.  Returns the number of the new generation."""
        base, last = self._span()
        new = last + 1
        with staging_dir(self.spark, "incremental") as staging:

            def stored(df: DataFrame, name: str) -> DataFrame:
                df.write.parquet(f"{staging}/{name}")
                return self.spark.read.parquet(f"{staging}/{name}")

            nothing = self.spark.createDataFrame([], "key STRING")
            people = visits = others = nothing
            affected = list(arrived)
            if last:
                people, visits, others = self._find_touched(arrived, known, stored)
                keys = (("patient_id", people.union(others)), ("visit_id", visits), ("visit_id", visits))
                affected = [
                    old.join(ids.withColumnRenamed("key", column), column, "left_semi").unionByName(rows)
                    for old, rows, (column, ids) in zip(known, arrived, keys, strict=True)
                ]
            run = Curation(*affected, icd, self.options)
            if last:
                self._require_same_codes(run)
            audit = AuditTrail(self.spark, self.audit_path)
            stage_audited(self.spark, run, staging, audit)
            self._write(people.select(hash_id("key").alias("key")), f"touched/{PATIENTS}", new)
            self._write(visits, f"touched/{VISITS}", new)
            others = others.select(hash_id("key").alias("_other"))
            for name, df in (run.curated() | run.quarantines()).items():
                if REPLACED_BY.get(name) == PATIENTS:
                    # The others were only looked up; what is stored about them still holds.
                    df = df.join(others, self._key(name) == F.col("_other"), "left_anti")
                if name not in DERIVED:
                    self._write(df, name, new)
            self._write_derived(base or new, new)
        self._commit(base or new, new)
        audit.append([("EXPORT", "EMR_OUTPUT", self.root), ("EXPORT", "QUARANTINE_OUTPUT", self.root)])
        return new

    def _find_touched(self, arrived: Sequence[DataFrame], known: Sequence[DataFrame], stored) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Ids of the arrived patients, of the visits whose verdicts may change, and of
        those visits' other patients."""
        patients, visits, labs = arrived
        people = stored(_ids(patients, "patient_id"), "people")
        pairs = feeds.null_all_tokens(known[1].unionByName(visits).select("visit_id", "patient_id"))
        of_people = pairs.join(people, F.col("patient_id") == F.col("key"), "left_semi")
        touched = _ids(visits, "visit_id").union(_ids(labs, "visit_id")).union(_ids(of_people, "visit_id"))
        touched = stored(touched.distinct(), "visits")
        named = _ids(pairs.join(touched, F.col("visit_id") == F.col("key"), "left_semi"), "patient_id")
        return people, touched, stored(named.join(people, "key", "left_anti"), "others")

    def _require_same_codes(self, run: Curation) -> None:
        codes = lambda df: df.select("icd_code").distinct()
        old, now = codes(self.table("dim_icd")), codes(run.dim_icd)
        if not old.exceptAll(now).union(now.exceptAll(old)).isEmpty():
            raise ValueError("the diagnosis codes have changed; curate all rows into a new store")

    def _write_derived(self, base: int, generation: int) -> None:
        visits = self._rows("fact_visit", base, generation)
        for name, derive in DERIVED.items():
            self._write(derive(visits), name, generation)

    def compact(self) -> None:
        """Stores all tables as one generation, so that reading them needs no look-up."""
        base, last = self._span()
        for name in TABLES:
            self._write(self._rows(name, base, last), name, last + 1)
        for kind in (PATIENTS, VISITS):
            self._write(self.spark.createDataFrame([], "key STRING"), f"touched/{kind}", last + 1)
        self._commit(last + 1, last + 1)

    # --------------------------------------------------------------- reports
    def changes(self, generation: int) -> DataFrame:
        """Per table, the rows before and after the update that made ``generation``, and
        how many are only in one of the two; copies count.  Rows of untouched keys are the
        same in both, so only the others are compared."""
        found = []
        for name in TABLES:
            before = old = self.table(name, generation - 1)
            new = self.spark.read.parquet(f"{self.root}/{name}").filter(F.col(GENERATION) == generation).drop(GENERATION)
            if name in REPLACED_BY:
                touched = self._touched(name).filter(F.col("_since") == generation)
                old = old.join(touched, self._key(name) == F.col("key"), "left_semi")
            rows, removed, added = before.count(), *count_changes(old, new)
            found.append((name, rows, removed, added, rows - removed + added))
        return self.spark.createDataFrame(found, "table_name STRING, rows_before BIGINT, removed BIGINT, added BIGINT, rows_after BIGINT")
