"""Models trained on the curated visits with Spark ML.

Both models train distributed (gradient and count aggregates over the
executors) on the fact table, are checked on a held-out split, and score
rows in parallel.  Feature spaces are bounded (hashed text, indexed
categories), so model size does not grow with the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.functions.dates import ltz_micros, ntz_micros
from curata.functions.text import fold
from curata.operators.sequence import with_running
from curata.session import new_run_dir

MISSED = ("cancelled", "no show")
DAY_MICROS = 86_400_000_000


AUC_BUCKETS = 1000


def bucketed_auc(scored: DataFrame, score: str = "score", label: str = "label", buckets: int = AUC_BUCKETS) -> float:
    """Area under the ROC curve from per-bucket positive and negative counts.

    Scores in [0, 1] are cut into ``buckets`` equal bins; pairs in different
    bins are ordered by their bins and pairs sharing a bin count half.  The
    aggregate is bounded by the bin count whatever the data size.
    """
    b = F.least(F.floor(F.col(score) * buckets), F.lit(buckets - 1)).cast("int")
    rows = scored.groupBy(b.alias("b")).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).alias("neg"),
    ).orderBy("b").collect()
    total_pos = sum(r.pos for r in rows)
    total_neg = sum(r.neg for r in rows)
    if not total_pos or not total_neg:
        return float("nan")
    wins, neg_below = 0.0, 0
    for r in rows:
        wins += r.pos * (neg_below + 0.5 * r.neg)
        neg_below += r.neg
    return wins / (total_pos * total_neg)


def accuracy(scored: DataFrame, prediction: str = "prediction", label: str = "label") -> float:
    value = scored.agg(F.avg((F.col(prediction) == F.col(label)).cast("double"))).first()[0]
    return float(value) if value is not None else float("nan")


def _stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once: fitting reads it many times, and scoring once more."""
    folder = new_run_dir(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@dataclass
class Scored:
    predictions: DataFrame
    held_out_metric: float
    baseline_metric: float


def visit_features(fact_visit: DataFrame) -> DataFrame:
    """Per visit: status class, site, calendar and lead-time features, and
    the patient's earlier visit and miss counts (by visit date)."""
    status = fold("visit_status")
    v = fact_visit.select(
        "visit_id",
        "patient_id_hash",
        "provider_id",
        "visit_date",
        fold("location").alias("site"),
        status.alias("status"),
        F.when(status.isin(*MISSED), 1.0).when(status == "completed", 0.0).alias("label"),
        F.month("visit_date").cast("double").alias("month"),
        F.dayofweek("visit_date").cast("double").alias("weekday"),
        ((ntz_micros("visit_date") - ltz_micros("extracted_at")) / F.lit(DAY_MICROS)).alias("lead_days"),
    )
    # Earlier visits and misses of the same patient: running sums over 30-day
    # buckets (so a patient with a huge history still spreads over many
    # tasks), minus the visit itself.
    known = v.filter(F.col("patient_id_hash").isNotNull()).withColumn("_one", F.lit(1)).withColumn("_miss", F.coalesce("label", F.lit(0.0)))
    bucket = F.floor(F.unix_date(F.to_date("visit_date")) / F.lit(30))
    order = ["visit_date", "visit_id"]
    known = with_running(known, ["patient_id_hash"], order, "_one", "_seen", bucket, "sum")
    known = with_running(known, ["patient_id_hash"], order, "_miss", "_missed", bucket, "sum")
    known = known.withColumn("prior_visits", (F.col("_seen") - 1).cast("double")).withColumn(
        "prior_missed", (F.col("_missed") - F.col("_miss")).cast("double")
    ).drop("_one", "_miss", "_seen", "_missed")
    unknown = v.filter(F.col("patient_id_hash").isNull()).withColumns({"prior_visits": F.lit(0.0), "prior_missed": F.lit(0.0)})
    v = known.unionByName(unknown)
    return v.fillna({"site": "(none)", "provider_id": "(none)", "lead_days": 0.0, "month": 0.0, "weekday": 0.0}).withColumn(
        "site", F.when(F.col("site") == "", "(none)").otherwise(F.col("site"))
    )


def cancellation_risk(fact_visit: DataFrame, seed: int = 7) -> Scored:
    """Train on completed vs cancelled/missed visits; score scheduled ones."""
    feats = _stored(visit_features(fact_visit.filter(F.col("visit_date").isNotNull())), "visit-features")
    labelled = feats.filter(F.col("label").isNotNull())
    stages = [
        StringIndexer(inputCol="provider_id", outputCol="provider_ix", handleInvalid="keep"),
        StringIndexer(inputCol="site", outputCol="site_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["provider_ix", "site_ix"], outputCols=["provider_vec", "site_vec"], handleInvalid="keep"),
        VectorAssembler(
            inputCols=["provider_vec", "site_vec", "month", "weekday", "lead_days", "prior_visits", "prior_missed"],
            outputCol="features",
        ),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
    ]
    train, test = labelled.randomSplit([0.8, 0.2], seed=seed)
    model = Pipeline(stages=stages).fit(train)
    held_out = model.transform(test).select("label", vector_to_array("probability")[1].alias("score"))
    auc = bucketed_auc(held_out)
    final = Pipeline(stages=stages).fit(labelled)
    scheduled = feats.filter(F.col("status") == "scheduled")
    scored = final.transform(scheduled).select(
        "visit_id", "patient_id_hash", "provider_id", "site", "visit_date",
        vector_to_array("probability")[1].alias("cancel_risk"),
    )
    return Scored(scored, auc, 0.5)


def code_suggestions(fact_visit: DataFrame, seed: int = 7, num_features: int = 1 << 10) -> Scored:
    """Learn codes from valid-coded visits' reason text, site and provider;
    suggest one for visits whose code is missing or unknown."""
    text = F.concat_ws(
        " ",
        F.lower(F.coalesce("reason_for_visit", F.lit(""))),
        F.concat(F.lit("site_"), F.regexp_replace(fold("location"), r"\W+", "_")),
        F.concat(F.lit("prov_"), F.lower(F.coalesce("provider_id", F.lit("")))),
    )
    v = _stored(fact_visit.select("visit_id", "icd_code", "icd_valid_flag", "reason_for_visit", text.alias("text")), "visit-texts")
    # Featurising is stateless and applies to any visit; only training rows
    # need a label index.
    featurize = Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\w]+"),
            HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features),
        ]
    ).fit(v.limit(0))
    known = v.filter("icd_valid_flag")
    indexer = StringIndexer(inputCol="icd_code", outputCol="label").fit(known)
    labelled = indexer.transform(featurize.transform(known))
    bayes = NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=1.0)
    train, test = labelled.randomSplit([0.8, 0.2], seed=seed)
    held_out = accuracy(bayes.fit(train).transform(test))
    top = train.groupBy("label").count().orderBy(F.desc("count"), "label").limit(1)
    baseline = test.join(top.select("label"), "label").count() / max(test.count(), 1)
    model = bayes.fit(labelled)
    label_of = F.array(*[F.lit(x) for x in indexer.labels])
    scored = model.transform(featurize.transform(v.filter(~F.col("icd_valid_flag"))))
    out = scored.select(
        "visit_id",
        F.col("icd_code").alias("current_code"),
        "reason_for_visit",
        F.get(label_of, F.col("prediction").cast("int")).alias("suggested_code"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )
    return Scored(out, held_out, baseline)
