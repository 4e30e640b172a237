"""Analytics over the de-identified star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curata.functions.dates import age_years
from curata.functions.text import PLAIN_DECIMAL, fold, strip_ws
from curata.operators.rules import RULE, SEVERITY
from curata.operators.sequence import with_neighbor, with_running
from curata.plans.curation import Curation
from curata.plans.records import patient_records
from curata.plans.release import coarsened_release

WIDE_TESTS = ("CBC", "HBA1C", "LDL", "TSH", "GLUCOSE")


def _run(spark: SparkSession, data_dir: str) -> Curation:
    return Curation.from_feeds(spark, data_dir)


def _patient_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    fv = _run(spark, data_dir).fact_visit()
    return fv.filter(F.col("patient_id_hash").isNotNull()).select(
        "visit_id", "patient_id_hash", "visit_date", "visit_status", "follow_up_date"
    )


PATIENT = ["patient_id_hash"]
VISIT_ORDER = ["visit_date", "visit_id"]


def _month_bucket():
    # Visits are ordered by date, so 30-day buckets follow the order and split
    # even a patient with a huge number of visits into many tasks.
    return F.floor(F.unix_date(F.to_date("visit_date")) / F.lit(30))


def _days_between(earlier: str, later: str):
    return F.datediff(F.to_date(later), F.to_date(earlier))


def visit_gap_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since the same patient's previous visit."""
    v = _patient_visits(spark, data_dir)
    n = with_neighbor(v, PATIENT, VISIT_ORDER, ["visit_id", "visit_date"], _month_bucket())
    return n.select("visit_id", "patient_id_hash", "prev_visit_id", _days_between("prev_visit_date", "visit_date").alias("gap_days"))


def visit_episodes(spark: SparkSession, data_dir: str, gap: int = 30) -> DataFrame:
    """Care episodes: a new one starts after more than ``gap`` days without a visit."""
    v = _patient_visits(spark, data_dir)
    n = with_neighbor(v, PATIENT, VISIT_ORDER, ["visit_date"], _month_bucket())
    gap_days = _days_between("prev_visit_date", "visit_date")
    n = n.withColumn("_start", (gap_days.isNull() | (gap_days > gap)).cast("int"))
    n = n.withColumn("_start_date", F.when(F.col("_start") == 1, F.to_date("visit_date")))
    n = with_running(n, PATIENT, VISIT_ORDER, "_start", "episode_no", _month_bucket(), "sum")
    # Dates never decrease along the order, so the latest start so far is the
    # running maximum of start dates.
    n = with_running(n, PATIENT, VISIT_ORDER, "_start_date", "episode_start", _month_bucket(), "max")
    return n.select("visit_id", "patient_id_hash", F.col("episode_no").cast("int").alias("episode_no"), "episode_start")


def revisit_within_30d(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Completed visits followed by the patient's next completed visit within ``days``."""
    v = _patient_visits(spark, data_dir).filter(fold("visit_status") == "completed")
    n = with_neighbor(v, PATIENT, VISIT_ORDER, ["visit_id", "visit_date"], _month_bucket(), prefix="next_", following=True)
    out = n.select("visit_id", "patient_id_hash", "next_visit_id", _days_between("visit_date", "next_visit_date").alias("days_to_next"))
    return out.filter((F.col("days_to_next") >= 0) & (F.col("days_to_next") <= days))


def follow_up_kept(spark: SparkSession, data_dir: str, tolerance: int = 7) -> DataFrame:
    """Whether each requested follow-up was met by a visit within ``tolerance`` days.

    A range join made an equi-join: each follow-up is expanded to the
    calendar days of its window and matched to the first two visits of that
    patient and day, so no follow-up meets more than two rows per day.
    """
    v = _patient_visits(spark, data_dir)
    asks = v.filter(F.col("follow_up_date").isNotNull()).select("visit_id", "patient_id_hash", "follow_up_date")
    days = F.sequence(F.date_sub(F.to_date("follow_up_date"), tolerance), F.date_add(F.to_date("follow_up_date"), tolerance))
    wanted = asks.select("visit_id", "patient_id_hash", F.explode(days).alias("_day"))
    seen = v.select(
        F.col("visit_id").alias("_m_id"), F.col("patient_id_hash").alias("_m_p"), F.col("visit_date").alias("_m_date"),
        F.to_date("visit_date").alias("_m_day"),
    )
    # The earliest two of a day suffice: one of them may be the asking visit itself.
    of_day = Window.partitionBy("_m_p", "_m_day").orderBy("_m_date", "_m_id")
    seen = seen.withColumn("_rn", F.row_number().over(of_day)).filter("_rn <= 2").drop("_rn")
    cond = (F.col("patient_id_hash") == F.col("_m_p")) & (F.col("_day") == F.col("_m_day")) & (F.col("visit_id") != F.col("_m_id"))
    matches = wanted.join(seen, cond, "inner").groupBy("visit_id").agg(
        F.min(F.struct("_m_date", "_m_id"))["_m_id"].alias("matched_visit_id")
    )
    out = asks.join(matches, "visit_id", "left")
    return out.select("visit_id", "patient_id_hash", "follow_up_date", "matched_visit_id", F.col("matched_visit_id").isNotNull().alias("kept"))


def provider_monthly_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per provider and month, split into completed and missed."""
    fv = _run(spark, data_dir).fact_visit()
    status = fold("visit_status")
    return fv.groupBy("provider_id", F.trunc("visit_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if(status == "completed").alias("completed"),
        F.count_if(status.isin("cancelled", "no show")).alias("missed"),
    )


def _site(c: str = "location"):
    return F.lower(strip_ws(c))


def daily_site_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per site and day with the trailing seven-day total."""
    fv = _run(spark, data_dir).fact_visit()
    daily = fv.groupBy(_site().alias("site"), F.to_date("visit_date").alias("day")).agg(F.count(F.lit(1)).alias("visits"))
    daily = daily.withColumn("_d", F.unix_date("day"))
    w = Window.partitionBy("site").orderBy("_d").rangeBetween(-6, 0)
    return daily.select("site", "day", "visits", F.sum("visits").over(w).alias("visits_7d"))


def top_diagnoses_per_site(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent codes of each site."""
    fv = _run(spark, data_dir).fact_visit().withColumn("site", _site())
    counts = fv.filter(F.col("site").isNotNull() & F.col("icd_code").isNotNull()).groupBy("site", "icd_code").agg(
        F.count(F.lit(1)).alias("visits")
    )
    w = Window.partitionBy("site").orderBy(F.col("visits").desc(), F.col("icd_code").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select("site", "rank", "icd_code", "visits")


def _numeric_value():
    t = strip_ws("test_value")
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def lab_test_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test: results, numeric results and their mean, spread and range."""
    fl = _run(spark, data_dir).fact_lab().withColumn("_x", _numeric_value())
    return fl.groupBy("test_name").agg(
        F.count(F.lit(1)).alias("results"),
        F.count("_x").alias("numeric_results"),
        F.mean("_x").alias("mean_value"),
        F.stddev_samp("_x").alias("stddev_value"),
        F.min("_x").alias("min_value"),
        F.max("_x").alias("max_value"),
    )


def lab_results_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common tests pivoted to one row per visit and one column per test."""
    fl = _run(spark, data_dir).fact_lab().filter(F.col("test_name").isin(*WIDE_TESTS))
    # Every lab of a visit carries that visit's pseudonym, so grouping by both
    # keeps one row per visit in a single aggregate.
    wide = fl.groupBy("visit_id", "patient_id_hash").pivot("test_name", list(WIDE_TESTS)).agg(F.first("test_value"))
    return wide.select("visit_id", "patient_id_hash", *[F.col(t).alias(t.lower()) for t in WIDE_TESTS])


def billing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed totals per visit year and currency, refunds and unbilled visits counted."""
    fv = _run(spark, data_dir).fact_visit()
    return fv.groupBy(F.year("visit_date").alias("visit_year"), F.upper(strip_ws("currency")).alias("currency")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.count("billable_amount").alias("billed"),
        F.sum("billable_amount").alias("total_amount"),
        F.count_if(F.col("billable_amount") < 0).alias("refunds"),
    )


def patient_visit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pseudonymised patient: visits, span, providers, codes and lab results."""
    run = _run(spark, data_dir)
    fv = run.fact_visit().filter(F.col("patient_id_hash").isNotNull())
    visits = fv.groupBy("patient_id_hash").agg(
        F.count(F.lit(1)).alias("visits"),
        F.min("visit_date").alias("first_visit"),
        F.max("visit_date").alias("last_visit"),
        F.count_distinct("provider_id").alias("providers"),
        F.count_distinct("icd_code").alias("codes"),
    )
    labs = run.fact_lab().filter(F.col("patient_id_hash").isNotNull()).groupBy("patient_id_hash").agg(F.count(F.lit(1)).alias("labs"))
    out = visits.join(labs, "patient_id_hash", "left")
    return out.select("patient_id_hash", "visits", "first_visit", "last_visit", "providers", "codes", F.coalesce("labs", F.lit(0)).cast("long").alias("labs"))


def age_band_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits by age band at visit, gender and diagnosis chapter."""
    run = _run(spark, data_dir)
    fv = run.fact_visit().filter(F.col("patient_id_hash").isNotNull())
    dp = run.dim_patient().select("patient_id_hash", F.col("date_of_birth").alias("_dob"), "gender")
    j = fv.join(dp, "patient_id_hash", "inner")
    band = (F.floor(age_years("_dob", "visit_date") / 10) * 10).cast("int")
    return j.groupBy(band.alias("age_band"), "gender", F.substring("icd_code", 1, 1).alias("chapter")).agg(
        F.count(F.lit(1)).alias("visits")
    )


def approx_patients_per_provider(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Visits and an estimate of distinct patients per provider (HyperLogLog++)."""
    fv = _run(spark, data_dir).fact_visit()
    return fv.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.approx_count_distinct("patient_id_hash", rsd).cast("double").alias("patients_estimate"),
    )


def approx_lab_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of numeric results per test from mergeable
    quantile sketches (rank error about 1/accuracy)."""
    fl = _run(spark, data_dir).fact_lab().withColumn("_x", _numeric_value()).filter(F.col("_x").isNotNull())
    agg = fl.groupBy("test_name").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("_x", [0.5, 0.9], accuracy).alias("_q")
    )
    return agg.select("test_name", "n", F.get("_q", 0).alias("median_estimate"), F.get("_q", 1).alias("p90_estimate"))


def quarantine_review_sample(spark: SparkSession, data_dir: str, per_stratum: int = 50, seed: int = 20260105) -> DataFrame:
    """A seeded uniform sample of up to ``per_stratum`` quarantined rows per
    entity and rule.

    Each row gets a pseudo-random key hashed from the seed and the row's
    content; the smallest keys of each stratum are kept.  The
    row-number limit is applied per task before the shuffle, so only a
    bounded number of candidates per stratum ever moves.
    """
    run = _run(spark, data_dir)
    p = run.tagged_patients.select(F.lit("patients").alias("entity"), RULE, SEVERITY, F.col("patient_id").alias("record_key"), F.to_json(F.struct("*")).alias("_row"))
    v = run.tagged_visits.select(F.lit("visits").alias("entity"), RULE, SEVERITY, F.col("visit_id").alias("record_key"), F.to_json(F.struct("*")).alias("_row"))
    lab = run.tagged_labs.select(
        F.lit("labs").alias("entity"), RULE, SEVERITY, F.concat_ws("|", "visit_id", "test_name").alias("record_key"), F.to_json(F.struct("*")).alias("_row")
    )
    rows = p.unionByName(v).unionByName(lab).filter(F.col(RULE).isNotNull())
    # Copies of a row are numbered, so that each is drawn by itself.
    copies = rows.groupBy("entity", RULE, SEVERITY, "record_key", "_row").agg(F.count("*").cast("int").alias("_n"))
    rows = copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_n")))
    keyed = rows.withColumn("_k", F.xxhash64(F.lit(seed), "_row", "_copy"))
    # Rows with equal content are interchangeable, so (key, content) orders
    # every stratum completely and the same seed draws the same rows.
    w = Window.partitionBy("entity", RULE).orderBy("_k", "_row")
    picked = keyed.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= per_stratum)
    return picked.select("entity", RULE, SEVERITY, "record_key")


def comorbidity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of diagnoses that occur in the same patients, and how much more often
    than chance would give (lift)."""
    visits = _run(spark, data_dir).fact_visit().filter(F.col("patient_id_hash").isNotNull() & F.col("icd_valid_flag"))
    codes = visits.select("patient_id_hash", "icd_code").distinct()
    patients = codes.groupBy("icd_code").agg(F.count("*").alias("n"))
    total = codes.agg(F.count_distinct("patient_id_hash")).scalar()
    # A patient has few different codes, so the pairs within one stay few.
    own = codes.groupBy("patient_id_hash").agg(F.array_sort(F.collect_set("icd_code")).alias("own"))
    first = own.select("own", F.posexplode("own").alias("at", "code_a"))
    pairs = first.select("code_a", F.explode(F.slice("own", F.col("at") + 2, F.size("own"))).alias("code_b"))
    pairs = pairs.groupBy("code_a", "code_b").agg(F.count("*").alias("patients"))
    side = lambda s: patients.select(F.col("icd_code").alias(f"code_{s}"), F.col("n").alias(f"patients_{s}"))
    out = pairs.join(side("a"), "code_a").join(side("b"), "code_b")
    lift = F.col("patients") * total / (F.col("patients_a").cast("double") * F.col("patients_b"))
    return out.select("code_a", "code_b", "patients", "patients_a", "patients_b", lift.alias("lift"))


def patient_record_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each de-identified patient's whole record, visits in time order with their labs."""
    return patient_records(Curation.from_feeds(spark, data_dir))


def research_release(spark: SparkSession, data_dir: str, k: int = 5, key: bytes = b"release-1") -> DataFrame:
    """Visits with their lab results under keyed pseudonyms; at least ``k`` patients share
    the traits shown.  Give every release a secret key of its own."""
    return coarsened_release(_run(spark, data_dir), k, key)
